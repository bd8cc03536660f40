WITH {{table_records}},
{{load_rules}}
SELECT feed_name, run_id,
       count(*) AS rows_fetched,
       count(*) FILTER (verdict = 'sound') AS rows_inserted,
       count(*) FILTER (verdict <> 'sound') AS rows_failed,
       if(rows_failed = 0, 'SUCCESS', 'PARTIAL') AS status
FROM validated
GROUP BY feed_name, run_id
