-- Every source key, with the type and length limit of its warehouse column.
fields(feed_name, source_key, kind, max_length) AS (
    VALUES ('covid_deaths', 'data_as_of', 'date', NULL),
           ('covid_deaths', 'start_week', 'date', NULL),
           ('covid_deaths', 'end_week', 'date', NULL),
           ('covid_deaths', 'state', 'text', 100),
           ('covid_deaths', 'condition_group', 'text', 255),
           ('covid_deaths', 'condition', 'text', 255),
           ('covid_deaths', 'icd10_codes', 'text', 100),
           ('covid_deaths', 'age_group', 'text', 50),
           ('covid_deaths', 'covid_19_deaths', 'int', NULL),
           ('covid_deaths', 'number_of_mentions', 'int', NULL),
           ('covid_deaths', 'flag', 'text', 10),
           ('chronic_disease', 'yearstart', 'int', NULL),
           ('chronic_disease', 'yearend', 'int', NULL),
           ('chronic_disease', 'locationabbr', 'text', 10),
           ('chronic_disease', 'locationdesc', 'text', 100),
           ('chronic_disease', 'category', 'text', 255),
           ('chronic_disease', 'topic', 'text', 255),
           ('chronic_disease', 'question', 'text', NULL),
           ('chronic_disease', 'datavaluetype', 'text', 100),
           ('chronic_disease', 'datavalue', 'decimal', NULL),
           ('chronic_disease', 'datavaluunit', 'text', 50),
           ('chronic_disease', 'stratificationcategory1', 'text', 100),
           ('vaccination', 'date', 'date', NULL),
           ('vaccination', 'location', 'text', 10),
           ('vaccination', 'mmwr_week', 'int', NULL),
           ('vaccination', 'administered_dose1_recip', 'bigint', NULL),
           ('vaccination', 'series_complete_yes', 'bigint', NULL),
           ('vaccination', 'additional_doses', 'bigint', NULL)
),
texts AS (
    SELECT * EXCLUDE (element), json_extract_string(element, '$.' || source_key) AS source_text,
           regexp_replace(replace(source_text, ',', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g')
               AS cleaned
    FROM records JOIN fields USING (feed_name)
),
numbers AS (
    SELECT *,
           CASE WHEN kind IN ('text', 'date') THEN NULL
                WHEN regexp_full_match(lower(cleaned), '[+-]?inf(inity)?') THEN 'inf'::DOUBLE
                WHEN regexp_full_match(lower(cleaned), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                THEN coalesce(try_cast(cleaned AS DOUBLE), 'inf'::DOUBLE)
           END AS number
    FROM texts
),
field_values AS MATERIALIZED (
    SELECT *,
           if(max_length IS NULL, source_text, left(source_text, max_length)) AS as_text,
           CASE WHEN regexp_matches(source_text, '^\d{4}-\d\d-\d\d') AND source_text >= '0001'
                THEN try_cast(left(source_text, 10) AS DATE) END AS as_date,
           try_cast(trunc(number) AS INTEGER) AS as_int,
           try_cast(trunc(number) AS BIGINT) AS as_bigint,
           CASE WHEN abs(number) < 1e-9 THEN 0::DECIMAL(24, 8)
                WHEN isfinite(number) THEN try_cast(cleaned AS DECIMAL(24, 8)) END AS as_decimal,
           coalesce(CASE kind
               WHEN 'text' THEN length(regexp_replace(source_text, ' +$', '')) > max_length
               WHEN 'date' THEN source_text <> '' AND as_date IS NULL
               WHEN 'int' THEN isfinite(number) AND as_int IS NULL
               WHEN 'bigint' THEN isfinite(number) AND as_bigint IS NULL
               ELSE isfinite(number) AND as_decimal IS NULL
           END, false) AS refused
    FROM numbers
),
validated AS (
    SELECT r.* EXCLUDE (element), floor(r.src_pos / 1000)::BIGINT AS batch_no,
           json_type(r.element) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
           CASE WHEN NOT is_object OR infinite THEN 'malformed'
                WHEN any_refused THEN 'violating'
                ELSE 'sound' END AS verdict
    FROM records r
    JOIN (SELECT record_no, bool_or(kind LIKE '%int' AND isinf(number)) AS infinite,
                 bool_or(refused) AS any_refused
          FROM field_values GROUP BY ALL) USING (record_no)
),
batched AS (
    SELECT *, verdict = 'sound' AND NOT bool_or(verdict = 'violating')
                  OVER (PARTITION BY feed_name, run_id, batch_no) AS is_stored
    FROM validated
)
