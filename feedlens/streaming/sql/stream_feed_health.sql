SELECT feed_name, completed_at::DATE - days_in::INTEGER AS period_start,
       count(*) AS n_runs,
       count(if(status = 'SUCCESS', 1, NULL)) AS n_success,
       count(if(status = 'PARTIAL', 1, NULL)) AS n_partial,
       count(if(status = 'NO_DATA', 1, NULL)) AS n_no_data,
       count(if(status = 'FAILED', 1, NULL)) AS n_failed,
       sum(coalesce(rows_fetched, 0))::BIGINT AS rows_fetched,
       sum(coalesce(rows_inserted, 0))::BIGINT AS rows_inserted,
       sum(coalesce(rows_inserted, 0)) / nullif(sum(rows_fetched), 0) * 100 AS success_rate_pct
FROM (SELECT *, unnest(range(7)) AS days_in FROM load_audit)
WHERE feed_name IS NOT NULL AND completed_at IS NOT NULL
GROUP BY feed_name, period_start
