first_doses AS (
    SELECT location, date, arg_max(administered_dose1, id) AS administered_dose1
    FROM raw_vaccination
    WHERE location IS NOT NULL AND date IS NOT NULL AND administered_dose1 IS NOT NULL
    GROUP BY ALL
)
