WITH {{table_records}},
{{load_rules}},
{{typed_chronic}}
SELECT * EXCLUDE (is_stored) FROM typed_chronic
