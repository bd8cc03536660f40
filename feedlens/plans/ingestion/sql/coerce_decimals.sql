WITH {{table_records}},
{{load_rules}}
SELECT run_id, src_pos, source_text AS datavalue, as_decimal AS data_value
FROM field_values
WHERE source_key = 'datavalue'
