-- A fresh load of all runs, with the unit taken from either spelling of its key.
WITH {{page_records}},
corrected AS (
    SELECT * REPLACE (
        CASE WHEN json_type(element) = 'OBJECT' AND (element ->> 'datavaluunit') IS NULL
             THEN json_merge_patch(element,
                                   json_object('datavaluunit', element ->> 'datavalueunit'))
             ELSE element END AS element)
    FROM records
    ANTI JOIN (FROM parsed_pages WHERE body_type <> 'ARRAY') USING (feed_name, run_id)
)
FROM (
    WITH records AS (FROM corrected),
    {{load_rules}},
    {{typed_chronic}}
    SELECT * EXCLUDE (verdict, is_stored) FROM typed_chronic WHERE is_stored
)
