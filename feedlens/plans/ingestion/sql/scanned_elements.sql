-- The elements of the landed arrays, without their JSON text, whose layout is open.
WITH {{page_records}}
SELECT page_id, src_pos, run_id, feed_name,
       json_type(element) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       coalesce(element ->> '$.state', element ->> '$.locationdesc', element ->> '$.location')
           AS place,
       coalesce(element ->> '$.covid_19_deaths', element ->> '$.datavalue',
                element ->> '$.administered_dose1_recip') AS value_text
FROM records
