fact_load_times AS (
    SELECT 'covid_deaths' AS feed_name, ingested_at FROM raw_covid_deaths
    UNION ALL SELECT 'chronic_disease', ingested_at FROM raw_chronic_disease
    UNION ALL SELECT 'vaccination', ingested_at FROM raw_vaccination
)
