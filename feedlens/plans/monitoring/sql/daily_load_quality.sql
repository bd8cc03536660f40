WITH days AS (
    SELECT feed_name, started_at::DATE AS load_date, count(*) AS n_runs,
           sum(coalesce(rows_fetched, 0))::BIGINT AS rows_fetched,
           sum(coalesce(rows_failed, 0))::BIGINT AS rows_failed,
           avg(date_diff('microsecond', started_at, completed_at)) / 1e6 AS avg_seconds
    FROM load_audit
    WHERE feed_name IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (avg_seconds),
       rows_failed / nullif(rows_fetched, 0) * 100 AS failure_pct,
       (SELECT sum(o.rows_failed) / nullif(sum(o.rows_fetched), 0) * 100 FROM days o
        WHERE o.feed_name = d.feed_name AND d.load_date - o.load_date BETWEEN 1 AND 7)
           AS prior_week_failure_pct,
       avg_seconds
FROM days d
