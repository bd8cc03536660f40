WITH {{page_records}},
{{load_rules}}
SELECT page_id, run_id, feed_name,
       count(verdict) AS rows_fetched,
       count(*) FILTER (verdict = 'sound') AS rows_inserted,
       count(*) FILTER (verdict <> 'sound') AS rows_failed,
       CASE WHEN body_type <> 'ARRAY' THEN 'FAILED' WHEN rows_fetched = 0 THEN 'NO_DATA'
            WHEN rows_failed = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
FROM parsed_pages SEMI JOIN fields USING (feed_name)
LEFT JOIN validated USING (page_id, run_id, feed_name)
GROUP BY page_id, run_id, feed_name, body_type
