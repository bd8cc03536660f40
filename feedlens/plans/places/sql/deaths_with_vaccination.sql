WITH {{current_cells}},
{{usual_codes}},
weekly AS (SELECT state, end_week, sum(deaths)::BIGINT AS deaths FROM all_ages GROUP BY ALL)
SELECT w.*, u.location, v.date AS vaccination_date, v.series_complete
FROM weekly w
LEFT JOIN usual_codes u USING (state)
LEFT JOIN raw_vaccination v ON v.location = u.location AND v.series_complete IS NOT NULL
                           AND v.date BETWEEN w.end_week - 28 AND w.end_week
QUALIFY row_number() OVER (PARTITION BY w.state, w.end_week ORDER BY v.date DESC, v.id DESC) = 1
