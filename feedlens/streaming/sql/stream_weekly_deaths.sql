WITH {{current_cells}}
SELECT state, end_week, count(*) AS n_cells, coalesce(sum(covid_19_deaths), 0)::BIGINT AS deaths,
       max(data_as_of) AS latest_release
FROM current_cells
WHERE age_group NOT IN ('All Ages', 'Not stated')
GROUP BY ALL
