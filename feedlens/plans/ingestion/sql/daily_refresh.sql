WITH new_runs AS MATERIALIZED (
{{run_status}}
),
sizes AS (
{{data_freshness}}
),
all_runs AS (
    SELECT *, rows_inserted AS added FROM new_runs
    UNION ALL BY NAME
    SELECT * FROM load_audit
)
SELECT table_name AS feed_name,
       (any_value(sizes.total_records) + coalesce(sum(added), 0))::BIGINT AS total_records,
       coalesce(sum(added), 0)::BIGINT AS new_records,
       count(a.feed_name) AS total_runs,
       sum(rows_inserted)::BIGINT AS total_rows_inserted,
       sum(rows_failed)::BIGINT AS total_rows_failed,
       count(*) FILTER (status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       round((total_rows_inserted / nullif(sum(rows_fetched), 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS success_rate_pct
FROM sizes LEFT JOIN all_runs a ON a.feed_name = table_name
GROUP BY table_name
