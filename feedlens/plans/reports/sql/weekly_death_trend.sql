WITH {{weekly_totals}}
SELECT *,
       round(avg(weekly_deaths) OVER (series ROWS 3 PRECEDING))::BIGINT AS moving_avg_4wk,
       lag(weekly_deaths) OVER series AS prev_week,
       weekly_deaths - prev_week AS week_over_week_change
FROM weekly_totals
WINDOW series AS (ORDER BY end_week)
ORDER BY end_week
