weekly_totals AS (
    SELECT end_week, sum(covid_19_deaths)::BIGINT AS weekly_deaths
    FROM raw_covid_deaths
    WHERE end_week IS NOT NULL AND covid_19_deaths IS NOT NULL
    GROUP BY end_week
)
