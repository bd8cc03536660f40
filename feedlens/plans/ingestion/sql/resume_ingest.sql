WITH new_runs AS (
{{run_status}}
)
SELECT run_id, feed_name, 1::BIGINT AS audit_rows, status, rows_inserted,
       rows_inserted AS stored_rows, rows_inserted AS distinct_ids
FROM new_runs
