WITH {{fact_load_times}},
runs AS (FROM load_audit WHERE feed_name IN ('covid_deaths', 'chronic_disease', 'vaccination')),
starts AS (
    FROM runs
    WHERE started_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY feed_name, started_at)
),
found AS (
    SELECT f.feed_name, if(ingested_at <= completed_at, id, NULL) AS id, count(*) AS n_rows
    FROM fact_load_times f
    ASOF LEFT JOIN starts s ON s.feed_name = f.feed_name AND s.started_at <= f.ingested_at
    GROUP BY ALL
)
SELECT feed_name, id AS audit_id, status, rows_inserted, coalesce(n_rows, 0) AS rows_found,
       rows_found - coalesce(rows_inserted, 0) AS difference
FROM runs FULL JOIN found USING (feed_name, id)
