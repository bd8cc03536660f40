WITH means AS (
    SELECT location_desc AS state, category,
           sum(data_value) / count(data_value) AS mean,
           -- The mean in whole units of 1e-18, so that equal means tie exactly.
           (sum(data_value) * 100000000)::HUGEINT * 10000000000 // count(data_value) AS units
    FROM raw_chronic_disease
    GROUP BY ALL
    HAVING count(data_value) > 0
),
placed AS (
    SELECT *, 1 + (SELECT count(*) FROM means o
                   WHERE o.category IS NOT DISTINCT FROM m.category AND o.units > m.units) AS place
    FROM means m
),
labelled AS (
    SELECT *, if(place <= 5, format('{} (#{})', category, place), NULL) AS label FROM placed
)
SELECT state,
       count_if(place <= 10)::BIGINT AS times_in_top10,
       round(avg(mean)::DECIMAL(38, 10), 2)::DOUBLE AS overall_avg,
       string_agg(label, ', ' ORDER BY place, label) AS top5_categories
FROM labelled
GROUP BY ALL
ORDER BY 2 DESC, 3 DESC, state NULLS LAST
LIMIT 20
