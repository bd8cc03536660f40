WITH {{current_cells}},
weekly AS (
    SELECT state, end_week + (6 - dayofweek(end_week))::INTEGER AS week_end,
           sum(deaths)::BIGINT AS deaths
    FROM all_ages
    GROUP BY ALL
),
calendar AS (
    SELECT state,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weekly
    GROUP BY state
)
SELECT state, week_end, deaths,
       avg(deaths) OVER (weeks ROWS 3 PRECEDING) AS avg_4wk,
       (count(deaths) OVER (weeks ROWS 3 PRECEDING))::INTEGER AS weeks_in_avg,
       deaths - lag(deaths) OVER weeks AS week_change
FROM calendar LEFT JOIN weekly USING (state, week_end)
WINDOW weeks AS (PARTITION BY state ORDER BY week_end)
