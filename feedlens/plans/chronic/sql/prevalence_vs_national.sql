WITH {{prevalence}},
means AS (
    SELECT state, question, year_start AS yr, avg(data_value) AS mean
    FROM prevalence
    WHERE stratification1 = 'Overall' AND question IS NOT NULL AND year_start IS NOT NULL
    GROUP BY ALL
)
SELECT s.state, question, yr, s.mean AS state_value, n.mean AS national_value,
       s.mean / nullif(n.mean, 0) AS ratio
FROM means s
LEFT JOIN (FROM means WHERE state = 'United States') n USING (question, yr)
WHERE s.state <> 'United States'
