WITH means AS (
    SELECT year_start AS yr, category, sum(data_value) / count(data_value) AS mean
    FROM raw_chronic_disease
    GROUP BY ALL
    HAVING count(data_value) > 0
),
steps AS (
    SELECT *, lag(mean) OVER (PARTITION BY category ORDER BY yr NULLS LAST) AS previous FROM means
)
SELECT yr, category,
       round(mean::DECIMAL(38, 10), 2)::DOUBLE AS avg_value,
       round(previous::DECIMAL(38, 10), 2)::DOUBLE AS prev_year_value,
       round((mean - previous)::DECIMAL(38, 10), 2)::DOUBLE AS yoy_change,
       round((100 * (mean / nullif(previous, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE AS yoy_pct_change
FROM steps
ORDER BY category NULLS LAST, yr NULLS LAST
