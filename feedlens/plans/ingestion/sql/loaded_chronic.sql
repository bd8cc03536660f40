-- The rows that a load stores, without their ids and load time.
WITH {{table_records}},
{{load_rules}},
{{typed_chronic}}
SELECT * EXCLUDE (verdict, is_stored) FROM typed_chronic WHERE is_stored
