records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, NULL::BIGINT AS page_id, *
    FROM (
        SELECT 'covid_deaths' AS feed_name, run_id, src_pos, to_json(r) AS element
        FROM deaths_records r
        UNION ALL SELECT 'chronic_disease', run_id, src_pos, to_json(r) FROM chronic_records r
        UNION ALL SELECT 'vaccination', run_id, src_pos, to_json(r) FROM vaccination_records r
    )
)
