parsed_pages AS MATERIALIZED (
    SELECT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) END AS body_type,
           CASE WHEN body_type = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM feed_pages
),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, *
    FROM (
        SELECT page_id, feed_name, run_id,
               page_offset + generate_subscripts(elements, 1) - 1 AS src_pos,
               unnest(elements) AS element
        FROM parsed_pages
    )
)
