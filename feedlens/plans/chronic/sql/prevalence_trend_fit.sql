WITH {{prevalence}},
years AS (
    SELECT state, category, year_start, avg(data_value) AS mean
    FROM prevalence
    WHERE state IS NOT NULL AND category IS NOT NULL AND year_start IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT state, category, count(*) AS n_years, max(year_start) AS last_year,
           regr_slope(mean, year_start) AS slope,
           regr_intercept(mean, year_start) + slope * (last_year::DOUBLE + 1) AS next_year_value
    FROM years
    GROUP BY state, category
)
SELECT * REPLACE (if(abs(slope) < 1e-9, 0, slope) AS slope,
                  if(abs(next_year_value) < 1e-9, 0, next_year_value) AS next_year_value)
FROM lines
WHERE n_years >= 3
