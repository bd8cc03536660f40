SELECT location,
       max(series_complete) AS fully_vaccinated,
       max(administered_dose1) AS at_least_one_dose,
       max(additional_doses) AS booster_doses,
       round((fully_vaccinated / nullif(at_least_one_dose, 0) * 100)::DECIMAL(38, 10), 1)::DOUBLE
           AS completion_rate_pct,
       rank() OVER (ORDER BY fully_vaccinated DESC) AS vaccination_rank
FROM raw_vaccination
WHERE series_complete IS NOT NULL
  AND location NOT IN ('US', 'PR', 'VI', 'GU', 'MP', 'AS', 'FM', 'MH', 'PW')
GROUP BY location
ORDER BY vaccination_rank, location
