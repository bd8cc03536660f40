WITH {{table_records}},
{{load_rules}},
{{typed_deaths}}
SELECT * EXCLUDE (is_stored) FROM typed_deaths
