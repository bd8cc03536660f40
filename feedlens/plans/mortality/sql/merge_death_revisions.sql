WITH {{current_cells}},
{{table_records}},
{{load_rules}},
{{typed_deaths}},
changes AS (
    FROM typed_deaths
    WHERE verdict = 'sound' AND data_as_of IS NOT NULL AND end_week IS NOT NULL
      AND state IS NOT NULL AND condition IS NOT NULL AND age_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY end_week, state, condition, age_group
                               ORDER BY data_as_of DESC, run_id DESC, src_pos DESC) = 1
),
decided AS (
    SELECT end_week, state, condition, age_group, c, t,
           CASE WHEN t.id IS NULL THEN 'inserted'
                WHEN c.run_id IS NULL THEN 'untouched'
                WHEN t.data_as_of IS NULL OR c.data_as_of > t.data_as_of THEN 'updated'
                ELSE 'stale' END AS action,
           action IN ('inserted', 'updated') AS applies
    FROM current_cells t FULL JOIN changes c USING (end_week, state, condition, age_group)
)
SELECT end_week, state, condition, age_group,
       if(applies, c.data_as_of, t.data_as_of) AS data_as_of,
       if(applies, c.covid_19_deaths, t.covid_19_deaths) AS covid_19_deaths,
       if(applies, c.number_of_mentions, t.number_of_mentions) AS number_of_mentions,
       if(applies, c.flag, t.flag) AS flag,
       action
FROM decided
