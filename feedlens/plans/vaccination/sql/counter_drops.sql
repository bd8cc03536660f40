WITH readings AS (
    SELECT location, counter_name, date, arg_max(reading, id) AS counter_value
    FROM raw_vaccination
    UNPIVOT (reading FOR counter_name IN (administered_dose1, series_complete, additional_doses))
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
drops AS (
    SELECT *, lag(date) OVER series AS prev_date, lag(counter_value) OVER series AS prev_value
    FROM readings
    WINDOW series AS (PARTITION BY location, counter_name ORDER BY date)
    QUALIFY counter_value < prev_value
)
SELECT *, prev_value - counter_value AS drop_size,
       (SELECT min(r.date) FROM readings r
        WHERE r.location = d.location AND r.counter_name = d.counter_name
          AND r.date > d.date AND r.counter_value >= d.prev_value) AS recovered_on
FROM drops d
