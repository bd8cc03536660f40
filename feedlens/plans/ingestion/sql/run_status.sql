WITH {{page_records}},
{{load_rules}},
runs AS (
    SELECT feed_name, run_id, coalesce(bool_or(body_type <> 'ARRAY'), false) AS broken
    FROM parsed_pages SEMI JOIN fields USING (feed_name)
    GROUP BY ALL
)
SELECT r.feed_name, r.run_id,
       count(record_no) AS rows_fetched,
       count(record_no) FILTER (is_stored) AS rows_inserted,
       count(record_no) FILTER (NOT is_stored) AS rows_failed,
       CASE WHEN broken THEN 'FAILED' WHEN rows_fetched = 0 THEN 'NO_DATA'
            WHEN rows_failed = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
FROM runs r
LEFT JOIN batched b ON b.feed_name = r.feed_name AND b.run_id = if(broken, NULL, r.run_id)
GROUP BY r.feed_name, r.run_id, broken
