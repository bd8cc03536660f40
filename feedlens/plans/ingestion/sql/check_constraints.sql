WITH {{table_records}},
{{load_rules}}
SELECT feed_name, run_id, src_pos, source_key,
       CASE kind WHEN 'text' THEN 'too_long' WHEN 'date' THEN 'bad_date' ELSE 'out_of_range' END
           AS reason,
       source_text
FROM field_values
WHERE refused AND record_no IN (SELECT record_no FROM validated WHERE verdict = 'violating')
