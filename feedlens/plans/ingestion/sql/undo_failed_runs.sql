WITH facts AS (
    SELECT 'covid_deaths' AS feed_name, id, ingested_at FROM raw_covid_deaths
    UNION ALL SELECT 'chronic_disease', id, ingested_at FROM raw_chronic_disease
    UNION ALL SELECT 'vaccination', id, ingested_at FROM raw_vaccination
),
starts AS (
    FROM load_audit
    WHERE started_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY feed_name, started_at)
),
judged AS (
    SELECT f.feed_name, f.id, s.id AS audit_id, ingested_at,
           coalesce(status = 'FAILED' AND ingested_at <= completed_at, false) AS removed
    FROM facts f
    ASOF LEFT JOIN starts s ON s.feed_name = f.feed_name AND s.started_at <= f.ingested_at
)
SELECT * EXCLUDE (removed), count(*) FILTER (NOT removed) OVER (PARTITION BY feed_name) AS rows_left
FROM judged
QUALIFY removed
