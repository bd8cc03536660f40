WITH {{table_records}},
{{load_rules}}
SELECT run_id, src_pos,
       max(as_date) FILTER (source_key = 'data_as_of') AS data_as_of,
       max(as_date) FILTER (source_key = 'start_week') AS start_week,
       max(as_date) FILTER (source_key = 'end_week') AS end_week,
       count_if(refused)::INTEGER AS n_invalid
FROM field_values
WHERE feed_name = 'covid_deaths' AND kind = 'date'
GROUP BY record_no, run_id, src_pos
