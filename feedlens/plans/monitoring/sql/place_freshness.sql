WITH periods AS (
    SELECT table_name, place, period, max(ingested_at) AS ingested_at,
           period - lag(period) OVER (PARTITION BY table_name, place ORDER BY period) AS gap,
           max(period) OVER (PARTITION BY table_name) AS newest
    FROM (
        SELECT 'covid_deaths' AS table_name, state AS place, end_week AS period, ingested_at
        FROM raw_covid_deaths
        UNION ALL SELECT 'vaccination', location, date, ingested_at FROM raw_vaccination
    )
    WHERE place IS NOT NULL AND period IS NOT NULL
    GROUP BY table_name, place, period
)
SELECT table_name, place, count(*) AS n_periods, max(period) AS last_period,
       min(newest - period)::INTEGER AS days_behind, max(gap)::INTEGER AS longest_gap_days,
       max(ingested_at) AS last_ingested
FROM periods
GROUP BY ALL
