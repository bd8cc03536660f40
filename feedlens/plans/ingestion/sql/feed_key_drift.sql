WITH {{page_records}},
{{load_rules}},
sent AS (
    SELECT DISTINCT record_no, feed_name, run_id, unnest(json_keys(element)) AS source_key
    FROM records SEMI JOIN fields USING (feed_name)
)
SELECT feed_name, source_key, kind IS NOT NULL AS is_known,
       count(run_id) AS n_records, count(DISTINCT run_id) AS n_runs,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM sent FULL JOIN fields USING (feed_name, source_key)
GROUP BY ALL
