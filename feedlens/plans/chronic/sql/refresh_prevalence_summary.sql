WITH {{table_records}},
{{load_rules}},
{{typed_chronic}}
SELECT location_desc AS state, category, count(*) AS n_values, count(run_id) AS n_added,
       avg(data_value) AS avg_prevalence
FROM (FROM raw_chronic_disease UNION ALL BY NAME FROM typed_chronic WHERE is_stored)
WHERE data_value_type = 'Age-adjusted prevalence' AND data_value IS NOT NULL
GROUP BY ALL
