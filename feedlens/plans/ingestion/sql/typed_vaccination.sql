typed_vaccination AS (
    SELECT b.run_id, b.src_pos,
           max(as_date) FILTER (source_key = 'date') AS date,
           max(as_text) FILTER (source_key = 'location') AS location,
           max(as_int) FILTER (source_key = 'mmwr_week') AS mmwr_week,
           max(as_bigint) FILTER (source_key = 'administered_dose1_recip') AS administered_dose1,
           max(as_bigint) FILTER (source_key = 'series_complete_yes') AS series_complete,
           max(as_bigint) FILTER (source_key = 'additional_doses') AS additional_doses,
           verdict, is_stored
    FROM batched b JOIN field_values USING (record_no, feed_name)
    WHERE feed_name = 'vaccination'
    GROUP BY record_no, b.run_id, b.src_pos, verdict, is_stored
)
