-- Without completed_at, which is a clock time.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id, feed_name ORDER BY fetched_at, page_id) AS nth
    FROM feed_pages
),
first_load AS (
    WITH feed_pages AS (FROM numbered WHERE nth % 2 = 1)
    FROM ({{run_status}})
),
final_load AS ({{run_status}}),
runs AS (
    SELECT run_id, feed_name, count(*) // 2 AS late_pages, min(fetched_at) AS started_at
    FROM feed_pages
    GROUP BY ALL
)
SELECT run_id, feed_name, late_pages,
       f.status AS first_status, f.rows_inserted AS first_inserted,
       l.rows_fetched, l.rows_inserted, l.rows_failed, l.status, l.rows_inserted AS stored_rows,
       started_at
FROM runs
JOIN first_load f USING (run_id, feed_name)
JOIN final_load l USING (run_id, feed_name)
