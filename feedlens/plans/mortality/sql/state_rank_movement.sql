WITH {{current_cells}},
months AS (
    SELECT state, date_trunc('month', end_week)::DATE AS month_start, sum(deaths)::BIGINT AS deaths
    FROM all_ages
    WHERE state NOT IN ('United States', 'Puerto Rico', 'New York City')
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY deaths DESC) AS death_rank,
           100 * deaths / nullif(sum(deaths) OVER (PARTITION BY month_start), 0) AS pct_of_month
    FROM months
)
SELECT r.*, p.death_rank AS prev_rank, p.death_rank - r.death_rank AS places_up
FROM ranked r
LEFT JOIN ranked p ON p.state = r.state AND p.month_start = r.month_start - INTERVAL 1 MONTH
