-- The weeks that are forecast, without the forecast itself.
WITH {{current_cells}}
SELECT state, condition, end_week, deaths AS actual,
       lag(deaths) OVER (PARTITION BY state, condition ORDER BY end_week) AS prev_value
FROM all_ages
WHERE deaths >= 0
QUALIFY prev_value IS NOT NULL AND end_week >= DATE '2023-07-01'
