WITH totals AS (
    SELECT state, sum(covid_19_deaths)::BIGINT AS total_deaths
    FROM raw_covid_deaths
    WHERE covid_19_deaths IS NOT NULL
      AND state NOT IN ('United States', 'Puerto Rico', 'New York City')
    GROUP BY state
)
SELECT *,
       rank() OVER (ORDER BY total_deaths DESC) AS death_rank,
       round((100 * total_deaths / nullif(sum(total_deaths) OVER (), 0))::DECIMAL(38, 10), 2)
           ::DOUBLE AS pct_of_total
FROM totals
ORDER BY death_rank, state
