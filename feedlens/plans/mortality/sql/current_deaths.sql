WITH {{current_cells}}
SELECT end_week, state, condition, age_group, id, data_as_of, covid_19_deaths, number_of_mentions,
       flag, n_rows
FROM current_cells
