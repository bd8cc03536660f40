typed_chronic AS (
    SELECT b.run_id, b.src_pos,
           max(as_int) FILTER (source_key = 'yearstart') AS year_start,
           max(as_int) FILTER (source_key = 'yearend') AS year_end,
           max(as_text) FILTER (source_key = 'locationabbr') AS location_abbr,
           max(as_text) FILTER (source_key = 'locationdesc') AS location_desc,
           max(as_text) FILTER (source_key = 'category') AS category,
           max(as_text) FILTER (source_key = 'topic') AS topic,
           max(as_text) FILTER (source_key = 'question') AS question,
           max(as_text) FILTER (source_key = 'datavaluetype') AS data_value_type,
           max(as_decimal) FILTER (source_key = 'datavalue') AS data_value,
           max(as_text) FILTER (source_key = 'datavaluunit') AS data_value_unit,
           max(as_text) FILTER (source_key = 'stratificationcategory1') AS stratification1,
           verdict, is_stored
    FROM batched b JOIN field_values USING (record_no, feed_name)
    WHERE feed_name = 'chronic_disease'
    GROUP BY record_no, b.run_id, b.src_pos, verdict, is_stored
)
