WITH RECURSIVE {{prevalence}},
passes AS (
    SELECT 0 AS pass, state, question, year_start, avg(data_value) AS entry, 0::DOUBLE AS effect
    FROM prevalence
    WHERE state <> 'United States' AND question IS NOT NULL AND year_start IS NOT NULL
    GROUP BY state, question, year_start
    UNION ALL
    SELECT pass + 1, state, question, year_start, entry,
           avg(entry - item_level) OVER (PARTITION BY state)
    FROM (SELECT *, avg(entry - effect) OVER (PARTITION BY question, year_start) AS item_level
          FROM passes WHERE pass < 10)
)
SELECT state, count(*) AS n_items, avg(entry) AS plain_mean,
       if(abs(max(effect)) < 1e-9, 0, max(effect)) AS burden
FROM passes
WHERE pass = 10
GROUP BY state
