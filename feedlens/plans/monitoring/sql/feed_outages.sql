WITH runs AS (
    SELECT *, row_number() OVER feed AS n, lead(completed_at) OVER feed AS next_completed_at
    FROM load_audit
    WHERE feed_name IS NOT NULL
    WINDOW feed AS (PARTITION BY feed_name ORDER BY id)
),
down AS (
    SELECT *, n - row_number() OVER (PARTITION BY feed_name ORDER BY id) AS outage
    FROM runs
    WHERE status IN ('FAILED', 'NO_DATA')
)
SELECT feed_name, min(id) AS first_id, max(id) AS last_id, count(*) AS n_runs,
       count_if(status = 'FAILED')::BIGINT AS n_failed, min(started_at) AS began_at,
       last(next_completed_at ORDER BY id) AS recovered_at
FROM down
GROUP BY feed_name, outage
