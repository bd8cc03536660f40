WITH {{table_records}},
{{load_rules}}
SELECT feed_name, run_id, batch_no,
       count(*) AS n_records,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'violating') AS n_violating,
       n_violating = 0 AS committed,
       count(*) FILTER (is_stored) AS rows_inserted,
       count(*) FILTER (verdict = 'sound' AND NOT is_stored) AS good_rows_lost
FROM batched
GROUP BY feed_name, run_id, batch_no
