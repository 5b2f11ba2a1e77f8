WITH stored AS (FROM trips_raw WHERE ${is_clean}),
expected AS (
    FROM (
        FROM trips_raw WHERE source_month NOT IN ('2022-12', '2023-01')
        UNION ALL SELECT *, '2022-12' FROM trip_file_dec
        UNION ALL SELECT *, '2023-01' FROM trip_file_jan
    )
    WHERE ${is_clean}
),
differing AS (
    (FROM expected EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM expected)
),
counted AS (
    SELECT source_month,
        count(*) FILTER (is_expected) AS expected_rows,
        count(*) FILTER (NOT is_expected) AS stored_rows
    FROM (
        SELECT source_month, true AS is_expected FROM expected
        UNION ALL SELECT source_month, false FROM stored
    )
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN stored_rows = 0 THEN 'missing'
        WHEN expected_rows = 0 THEN 'surplus'
        WHEN source_month IN (SELECT source_month FROM differing) THEN 'stale'
        ELSE 'current'
    END AS status
FROM counted
