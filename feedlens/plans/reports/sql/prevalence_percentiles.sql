WITH means AS (
    SELECT location_desc AS state, category,
           sum(data_value) / count(*) AS mean,
           -- The mean in whole units of 1e-18, so that equal means tie exactly.
           (sum(data_value) * 100000000)::HUGEINT * 10000000000 // count(*) AS units
    FROM raw_chronic_disease
    WHERE data_value_type = 'Age-adjusted prevalence' AND data_value IS NOT NULL
    GROUP BY ALL
)
SELECT state, category,
       round(mean::DECIMAL(38, 10), 2)::DOUBLE AS avg_prevalence,
       ntile(4) OVER (peers ORDER BY units, state NULLS LAST) AS quartile,
       round((100 * percent_rank() OVER (peers ORDER BY units))::DECIMAL(38, 10), 1)::DOUBLE
           AS percentile_rank
FROM means
WINDOW peers AS (PARTITION BY category)
ORDER BY category NULLS LAST, avg_prevalence DESC, state NULLS LAST
