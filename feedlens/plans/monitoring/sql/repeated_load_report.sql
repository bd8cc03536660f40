WITH contents AS (
    SELECT 'covid_deaths' AS table_name, id, ingested_at,
           json_array(*COLUMNS(* EXCLUDE (id, ingested_at))) AS content
    FROM raw_covid_deaths
    UNION ALL
    SELECT 'chronic_disease', id, ingested_at, json_array(*COLUMNS(* EXCLUDE (id, ingested_at)))
    FROM raw_chronic_disease
    UNION ALL
    SELECT 'vaccination', id, ingested_at, json_array(*COLUMNS(* EXCLUDE (id, ingested_at)))
    FROM raw_vaccination
)
SELECT table_name, date_trunc('month', ingested_at)::DATE AS load_month,
       count(*) AS n_rows, count(*) FILTER (id > first_id) AS n_repeats,
       100 * n_repeats / n_rows AS repeat_pct
FROM (SELECT *, min(id) OVER (PARTITION BY table_name, content) AS first_id FROM contents)
GROUP BY table_name, load_month
