WITH {{age_band_rows}},
totals AS (SELECT age_group, sum(covid_19_deaths)::BIGINT AS deaths FROM age_band_rows GROUP BY ALL)
SELECT *,
       (sum(deaths) OVER (ORDER BY deaths DESC, age_group))::BIGINT AS running_total,
       round((100 * deaths / nullif(sum(deaths) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS pct_share
FROM totals
ORDER BY deaths DESC, age_group
