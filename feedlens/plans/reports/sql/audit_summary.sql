SELECT feed_name,
       count(*) AS total_runs,
       sum(rows_inserted)::BIGINT AS total_rows_inserted,
       sum(rows_failed)::BIGINT AS total_rows_failed,
       round((total_rows_inserted / nullif(sum(rows_fetched), 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS success_rate_pct,
       count(*) FILTER (status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       max(completed_at) AS last_run
FROM load_audit
GROUP BY feed_name
ORDER BY last_run DESC NULLS FIRST, feed_name NULLS LAST
