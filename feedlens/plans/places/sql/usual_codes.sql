usual_codes AS (
    SELECT location_desc AS state, location_abbr AS location
    FROM raw_chronic_disease
    WHERE location_abbr IS NOT NULL
    GROUP BY location_desc, location_abbr
    QUALIFY row_number() OVER (PARTITION BY location_desc ORDER BY count(*) DESC, location_abbr) = 1
)
