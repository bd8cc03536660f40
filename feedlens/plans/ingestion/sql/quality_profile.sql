WITH {{table_records}},
{{load_rules}}
SELECT feed_name, source_key AS column_name,
       count(record_no) AS n_rows,
       count(record_no) FILTER (coalesce(source_text, '') = '') AS n_missing,
       count(record_no) FILTER (kind NOT IN ('text', 'date') AND source_text <> ''
                                AND isfinite(number) IS NOT TRUE) AS n_unparsed,
       count(record_no) FILTER (refused) AS n_violations
FROM fields LEFT JOIN field_values USING (feed_name, source_key, kind)
GROUP BY ALL
