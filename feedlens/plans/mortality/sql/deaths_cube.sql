WITH {{current_cells}}
SELECT yr, state, age_group, condition,
       count(*) AS n_cells,
       coalesce(sum(covid_19_deaths), 0)::BIGINT AS deaths,
       count(*) FILTER (covid_19_deaths IS NULL AND flag = 'suppressed') AS n_suppressed,
       deaths + n_suppressed AS deaths_low,
       deaths + 9 * n_suppressed AS deaths_high
FROM (SELECT *, year(end_week)::INTEGER AS yr FROM current_cells)
WHERE state NOT IN ('United States', 'Puerto Rico', 'New York City')
  AND age_group NOT IN ('All Ages', 'Not stated')
GROUP BY CUBE (yr, state, age_group, condition)
HAVING count(*) > 0
