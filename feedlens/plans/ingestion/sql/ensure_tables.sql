SELECT 'raw_covid_deaths' AS table_name, count(*) AS n_rows, max(id) AS last_id
FROM raw_covid_deaths
UNION ALL SELECT 'raw_chronic_disease', count(*), max(id) FROM raw_chronic_disease
UNION ALL SELECT 'raw_vaccination', count(*), max(id) FROM raw_vaccination
UNION ALL SELECT 'load_audit', count(*), max(id) FROM load_audit
