WITH {{first_doses}},
dated AS (SELECT *, date + (6 - dayofweek(date))::INTEGER AS saturday FROM first_doses),
calendar AS (
    SELECT location,
           unnest(generate_series(min(saturday), max(saturday), INTERVAL 7 DAY))::DATE AS week_end
    FROM dated
    GROUP BY location
),
weeks AS (
    SELECT c.location, week_end, administered_dose1 AS cumulative_doses,
           saturday <> week_end AS is_filled,
           cumulative_doses - lag(administered_dose1)
               OVER (PARTITION BY c.location ORDER BY week_end) AS new_doses
    FROM calendar c ASOF JOIN dated d ON d.location = c.location AND d.date <= c.week_end
)
SELECT *, avg(new_doses) OVER (PARTITION BY location ORDER BY week_end ROWS 3 PRECEDING) AS avg_4wk
FROM weeks
