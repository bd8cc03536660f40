typed_deaths AS (
    SELECT b.run_id, b.src_pos,
           max(as_date) FILTER (source_key = 'data_as_of') AS data_as_of,
           max(as_date) FILTER (source_key = 'start_week') AS start_week,
           max(as_date) FILTER (source_key = 'end_week') AS end_week,
           max(as_text) FILTER (source_key = 'state') AS state,
           max(as_text) FILTER (source_key = 'condition_group') AS condition_group,
           max(as_text) FILTER (source_key = 'condition') AS condition,
           max(as_text) FILTER (source_key = 'icd10_codes') AS icd10_codes,
           max(as_text) FILTER (source_key = 'age_group') AS age_group,
           max(as_int) FILTER (source_key = 'covid_19_deaths') AS covid_19_deaths,
           max(as_int) FILTER (source_key = 'number_of_mentions') AS number_of_mentions,
           max(as_text) FILTER (source_key = 'flag') AS flag,
           verdict, is_stored
    FROM batched b JOIN field_values USING (record_no, feed_name)
    WHERE feed_name = 'covid_deaths'
    GROUP BY record_no, b.run_id, b.src_pos, verdict, is_stored
)
