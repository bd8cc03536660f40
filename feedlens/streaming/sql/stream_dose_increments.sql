WITH {{first_doses}}
SELECT d.*, p.date AS prev_date, d.administered_dose1 - p.administered_dose1 AS new_doses
FROM first_doses d ASOF LEFT JOIN first_doses p ON p.location = d.location AND p.date < d.date
