WITH {{current_cells}}
SELECT *, count(*) OVER baseline AS n_baseline,
       avg(deaths) OVER baseline AS baseline_mean,
       stddev_samp(deaths) OVER baseline AS baseline_sd,
       (deaths - baseline_mean) / baseline_sd AS z_score
FROM all_ages
WINDOW baseline AS (PARTITION BY state, condition ORDER BY end_week
                    ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY n_baseline >= 4 AND min(deaths) OVER baseline < max(deaths) OVER baseline
    AND z_score > 3.000001
