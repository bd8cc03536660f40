WITH readings AS (
    SELECT location, date, administered_dose1 AS counter,
           row_number() OVER (PARTITION BY location ORDER BY date NULLS LAST, counter) AS n
    FROM raw_vaccination
    WHERE counter IS NOT NULL
),
rises AS (
    SELECT r.date, sum(r.counter - p.counter)::BIGINT AS national_weekly_doses
    FROM readings r
    JOIN readings p ON p.location IS NOT DISTINCT FROM r.location AND p.n = r.n - 1
    WHERE r.counter > p.counter
    GROUP BY ALL
)
SELECT *, avg(national_weekly_doses) OVER (ORDER BY date NULLS LAST ROWS 3 PRECEDING)
              AS rolling_4wk_avg
FROM rises
ORDER BY date NULLS LAST
