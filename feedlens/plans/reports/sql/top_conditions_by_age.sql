WITH {{age_band_rows}},
totals AS (
    SELECT age_group, condition, sum(covid_19_deaths)::BIGINT AS deaths
    FROM age_band_rows
    WHERE condition IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY age_group ORDER BY deaths DESC) AS rnk
FROM totals
QUALIFY rnk <= 3
ORDER BY age_group, rnk, condition
