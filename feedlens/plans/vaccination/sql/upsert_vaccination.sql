WITH {{table_records}},
{{load_rules}},
{{typed_vaccination}},
target AS (
    SELECT location, date,
           struct_pack(mmwr_week, administered_dose1, series_complete, additional_doses) AS stored
    FROM raw_vaccination
    QUALIFY id = max(id) OVER (PARTITION BY location, date)
),
changes AS (
    SELECT location, date,
           struct_pack(mmwr_week, administered_dose1, series_complete, additional_doses) AS sent
    FROM typed_vaccination
    WHERE verdict = 'sound'
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY run_id DESC, src_pos DESC) = 1
)
SELECT date, location, unnest(coalesce(sent, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN sent IS NOT NULL AND sent IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM target FULL JOIN changes USING (location, date)
WHERE location IS NOT NULL AND date IS NOT NULL
