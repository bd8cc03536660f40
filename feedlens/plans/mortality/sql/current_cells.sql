current_cells AS (
    SELECT *, count(*) OVER cell AS n_rows
    FROM raw_covid_deaths
    WHERE end_week IS NOT NULL AND state IS NOT NULL
      AND condition IS NOT NULL AND age_group IS NOT NULL
    WINDOW cell AS (PARTITION BY end_week, state, condition, age_group)
    QUALIFY row_number() OVER (cell ORDER BY data_as_of DESC NULLS LAST, id DESC) = 1
),
all_ages AS (
    SELECT state, condition, end_week, covid_19_deaths::BIGINT AS deaths
    FROM current_cells
    WHERE age_group = 'All Ages' AND deaths IS NOT NULL
)
