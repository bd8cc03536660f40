WITH {{prevalence}},
means AS (
    SELECT state, category, avg(data_value) AS mean
    FROM prevalence
    WHERE state <> 'United States'
    GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_states,
       if(min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean), corr(a.mean, b.mean), NULL)
           AS correlation
FROM means a JOIN means b ON a.state = b.state AND a.category < b.category
GROUP BY ALL
HAVING count(*) >= 3
