WITH cells AS (
    SELECT state, (min(ingested_at)::DATE - end_week)::INTEGER AS delay
    FROM raw_covid_deaths
    WHERE end_week IS NOT NULL AND state IS NOT NULL AND condition IS NOT NULL
      AND age_group IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY end_week, state, condition, age_group
)
SELECT state, count(*) AS n_cells,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
       max(delay) AS max_days,
       count(*) FILTER (delay > 28) AS n_late
FROM cells
GROUP BY state
