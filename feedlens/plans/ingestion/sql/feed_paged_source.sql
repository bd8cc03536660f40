WITH {{page_records}}
SELECT run_id, feed_name, page_offset, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body_type IS NULL THEN 'not_json'
            WHEN body_type <> 'ARRAY' THEN 'not_array'
            WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       coalesce(len(elements), 0) AS n_records,
       page_offset + nullif(n_records, 0) - 1 AS last_pos
FROM parsed_pages
