WITH readings AS (
    SELECT location, date, arg_max(series_complete, id) AS done,
           max(done) OVER (PARTITION BY location) AS peak
    FROM raw_vaccination
    WHERE date IS NOT NULL AND series_complete IS NOT NULL
      AND location NOT IN ('US', 'PR', 'VI', 'GU', 'MP', 'AS', 'FM', 'MH', 'PW')
    GROUP BY location, date
)
SELECT location, milestone_pct, peak,
       min(date) FILTER (100 * done::HUGEINT >= milestone_pct * peak::HUGEINT) AS reached_on,
       (reached_on - min(date))::INTEGER AS days_taken,
       rank() OVER (PARTITION BY milestone_pct ORDER BY reached_on) AS speed_rank
FROM (SELECT *, unnest([25, 50, 75, 90]) AS milestone_pct FROM readings)
WHERE peak > 0
GROUP BY location, milestone_pct, peak
