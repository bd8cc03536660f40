WITH {{weekly_totals}}
SELECT *,
       lead(weekly_deaths) OVER (ORDER BY end_week) AS next_week,
       next_week - weekly_deaths AS next_week_change
FROM weekly_totals
ORDER BY end_week
