-- The cells that get an estimate, without the estimate itself.
WITH {{current_cells}}
SELECT end_week, state, condition, age_group
FROM current_cells
WHERE covid_19_deaths IS NULL AND flag = 'suppressed'
