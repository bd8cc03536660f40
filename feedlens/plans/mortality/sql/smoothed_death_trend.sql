WITH {{current_cells}}
SELECT *, list_reduce(list(deaths::DOUBLE) OVER (PARTITION BY state, condition ORDER BY end_week),
                      lambda level, latest: 0.6 * level + 0.4 * latest) AS smoothed
FROM all_ages
WHERE deaths >= 0
