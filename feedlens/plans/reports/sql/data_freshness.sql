WITH {{fact_load_times}}
SELECT table_name,
       max(ingested_at) AS last_ingested,
       date_diff('microsecond', last_ingested, TIMESTAMP '2024-03-01 06:00:00') AS data_age,
       count(feed_name) AS total_records
FROM (VALUES ('covid_deaths'), ('chronic_disease'), ('vaccination')) names(table_name)
LEFT JOIN fact_load_times ON feed_name = table_name
GROUP BY table_name
ORDER BY last_ingested DESC NULLS FIRST, table_name
