SELECT *, count(*) OVER copies AS n_copies
FROM raw_chronic_disease
WINDOW copies AS (PARTITION BY year_start, year_end, location_abbr, location_desc, category, topic,
                               question, data_value_type, data_value, data_value_unit,
                               stratification1)
QUALIFY id = min(id) OVER copies
