WITH {{table_records}},
{{load_rules}},
{{typed_vaccination}}
SELECT * EXCLUDE (is_stored) FROM typed_vaccination
