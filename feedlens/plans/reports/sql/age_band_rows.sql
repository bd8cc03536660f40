age_band_rows AS (
    FROM raw_covid_deaths
    WHERE age_group NOT IN ('All Ages', 'Not stated') AND covid_19_deaths IS NOT NULL
)
