-- The summary of a star export, without the indicator keys, whose values are open.
SELECT category, topic, question, data_value_type, data_value_unit,
       count(*) AS n_facts,
       count(DISTINCT (location_abbr, location_desc)) AS n_places,
       sum(data_value) AS value_sum
FROM raw_chronic_disease
GROUP BY ALL
