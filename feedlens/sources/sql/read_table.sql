SELECT * FROM raw_covid_deaths
