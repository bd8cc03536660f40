WITH cutoffs AS (
    SELECT (DATE '2021-01-01' + to_months(3 * n::INTEGER))::DATE - 1 AS cutoff
    FROM generate_series(1, 12) quarters(n)
),
known AS (
    FROM raw_covid_deaths JOIN cutoffs ON data_as_of <= cutoff
    WHERE age_group = 'All Ages' AND end_week IS NOT NULL AND condition IS NOT NULL
      AND state NOT IN ('United States', 'Puerto Rico', 'New York City')
    QUALIFY row_number() OVER (PARTITION BY cutoff, end_week, state, condition
                               ORDER BY data_as_of DESC, id DESC) = 1
)
SELECT cutoff, state, count(*) AS n_cells,
       coalesce(sum(covid_19_deaths), 0)::BIGINT AS total_deaths,
       rank() OVER (PARTITION BY cutoff ORDER BY total_deaths DESC) AS death_rank
FROM known
GROUP BY cutoff, state
