WITH {{usual_codes}},
states AS (SELECT state FROM raw_covid_deaths UNION SELECT location_desc FROM raw_chronic_disease)
SELECT state, location,
       (SELECT sum(covid_19_deaths)::BIGINT FROM raw_covid_deaths d WHERE d.state = s.state)
           AS total_deaths,
       (SELECT avg(data_value) FROM raw_chronic_disease
        WHERE location_desc = s.state AND data_value_type = 'Age-adjusted prevalence')
           AS avg_prevalence,
       (SELECT max(series_complete) FROM raw_vaccination v WHERE v.location = u.location)
           AS fully_vaccinated,
       (SELECT max(series_complete) / nullif(max(administered_dose1), 0) * 100
        FROM raw_vaccination v WHERE v.location = u.location AND series_complete IS NOT NULL)
           AS completion_rate_pct
FROM states s LEFT JOIN usual_codes u USING (state)
WHERE state NOT IN ('United States', 'Puerto Rico', 'New York City')
