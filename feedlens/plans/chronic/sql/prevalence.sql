prevalence AS (
    SELECT *, location_desc AS state
    FROM raw_chronic_disease
    WHERE data_value_type = 'Age-adjusted prevalence' AND data_value IS NOT NULL
)
