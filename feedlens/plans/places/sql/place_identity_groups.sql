WITH RECURSIVE pairs AS (
    SELECT location_abbr, location_desc, count(*) AS n_rows
    FROM raw_chronic_disease
    WHERE location_abbr <> '' AND location_desc <> ''
    GROUP BY ALL
),
reachable(code, other) AS (
    SELECT location_abbr, location_abbr FROM pairs
    UNION
    SELECT code, b.location_abbr
    FROM reachable JOIN pairs a ON a.location_abbr = other JOIN pairs b USING (location_desc)
),
placed AS (
    SELECT *, (SELECT min(other) FROM reachable WHERE code = location_abbr) AS place_code,
           sum(n_rows) OVER (PARTITION BY location_desc) AS name_rows
    FROM pairs
)
SELECT * EXCLUDE (name_rows),
       first_value(location_desc) OVER (place ORDER BY name_rows DESC, location_desc) AS place_name,
       count(*) OVER place AS n_pairs
FROM placed
WINDOW place AS (PARTITION BY place_code)
