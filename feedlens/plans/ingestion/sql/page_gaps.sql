WITH requests AS MATERIALIZED (
{{feed_paged_source}}
)
FROM (
    SELECT p.run_id, p.feed_name,
           coalesce(max(earlier.last_pos) + 1, 0) AS first_missing,
           p.page_offset - 1 AS last_missing,
           p.page_offset - first_missing AS n_missing
    FROM requests p
    LEFT JOIN requests earlier ON earlier.run_id = p.run_id AND earlier.feed_name = p.feed_name
                              AND earlier.page_offset < p.page_offset
    WHERE p.n_records > 0
    GROUP BY p.run_id, p.feed_name, p.page_offset
)
WHERE n_missing > 0
UNION ALL
SELECT run_id, feed_name, first_missing, first_empty - 1, first_empty - first_missing
FROM (
    SELECT run_id, feed_name, first_missing,
           min(page_offset) FILTER (outcome = 'empty') AS first_empty
    FROM (
        SELECT *, coalesce(max(last_pos) OVER (PARTITION BY run_id, feed_name) + 1, 0)
                      AS first_missing
        FROM requests
    )
    WHERE page_offset >= first_missing
    GROUP BY ALL
    HAVING first(outcome ORDER BY page_offset) <> 'empty'
)
