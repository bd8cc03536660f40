WITH {{table_records}},
{{load_rules}}
SELECT run_id, src_pos,
       max(as_bigint) FILTER (source_key = 'mmwr_week') AS mmwr_week,
       max(as_bigint) FILTER (source_key = 'administered_dose1_recip') AS administered_dose1_recip,
       max(as_bigint) FILTER (source_key = 'series_complete_yes') AS series_complete_yes,
       max(as_bigint) FILTER (source_key = 'additional_doses') AS additional_doses
FROM field_values
WHERE feed_name = 'vaccination'
GROUP BY record_no, run_id, src_pos
