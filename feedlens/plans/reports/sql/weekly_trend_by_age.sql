WITH {{age_band_rows}},
weeks AS (
    SELECT age_group, end_week, sum(covid_19_deaths)::BIGINT AS weekly_deaths
    FROM age_band_rows
    WHERE end_week IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round(avg(weekly_deaths) OVER (series ROWS 3 PRECEDING))::BIGINT AS moving_avg_4wk,
       lag(weekly_deaths) OVER series AS prev_week,
       weekly_deaths - prev_week AS week_over_week_change
FROM weeks
WINDOW series AS (PARTITION BY age_group ORDER BY end_week)
ORDER BY age_group, end_week
