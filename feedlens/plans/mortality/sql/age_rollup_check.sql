WITH {{current_cells}},
details AS (
    SELECT end_week, state, condition,
           coalesce(sum(covid_19_deaths), 0)::BIGINT AS detail_sum,
           count(*) - count(covid_19_deaths) AS n_hidden
    FROM current_cells
    WHERE age_group <> 'All Ages'
    GROUP BY ALL
)
SELECT end_week, state, condition, deaths AS all_ages, detail_sum, n_hidden,
       deaths - detail_sum - if(deaths < detail_sum + n_hidden, 1, 9) * n_hidden AS gap
FROM all_ages JOIN details USING (end_week, state, condition)
WHERE deaths NOT BETWEEN detail_sum + n_hidden AND detail_sum + 9 * n_hidden
