WITH {{page_records}},
{{load_rules}}
SELECT page_id, src_pos, run_id, feed_name, if(is_object, 'infinite_number', 'not_object') AS reason
FROM validated
WHERE verdict = 'malformed'
