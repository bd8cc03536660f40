WITH releases AS (
    FROM raw_covid_deaths
    WHERE end_week IS NOT NULL AND state IS NOT NULL AND condition IS NOT NULL
      AND age_group IS NOT NULL AND data_as_of IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY end_week, state, condition, age_group, data_as_of)
),
versions AS (
    FROM releases
    WINDOW cell AS (PARTITION BY end_week, state, condition, age_group ORDER BY data_as_of)
    QUALIFY lag(id) OVER cell IS NULL
         OR covid_19_deaths IS DISTINCT FROM lag(covid_19_deaths) OVER cell
)
SELECT end_week, state, condition, age_group,
       (row_number() OVER cell)::INTEGER AS version_no,
       data_as_of AS valid_from,
       lead(data_as_of) OVER cell AS valid_to,
       covid_19_deaths,
       covid_19_deaths::BIGINT - lag(covid_19_deaths) OVER cell AS revised_by
FROM versions
WINDOW cell AS (PARTITION BY end_week, state, condition, age_group ORDER BY data_as_of)
