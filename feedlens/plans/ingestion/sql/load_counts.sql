WITH {{table_records}},
{{load_rules}}
SELECT feed_name, run_id,
       count(*) AS rows_fetched,
       count(*) FILTER (is_stored) AS rows_inserted,
       count(*) FILTER (NOT is_stored) AS rows_failed
FROM batched
GROUP BY ALL
