WITH readings AS (
    FROM raw_vaccination
    WHERE location IS NOT NULL AND date IS NOT NULL
      AND administered_dose1 IS NOT NULL AND series_complete IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY location, date)
)
SELECT r.location, r.date, r.administered_dose1, min(later.date) AS caught_up_on,
       (caught_up_on - r.date)::INTEGER AS lag_days
FROM readings r
LEFT JOIN readings later ON later.location = r.location AND later.date >= r.date
                        AND later.series_complete >= r.administered_dose1
WHERE r.administered_dose1 > 0
GROUP BY r.location, r.date, r.administered_dose1
