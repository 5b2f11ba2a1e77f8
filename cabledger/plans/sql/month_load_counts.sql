SELECT *, row_count > 0 AS loaded
FROM (
    SELECT 'month' AS level, label AS source_month, count(source_month) AS row_count
    FROM (SELECT source_month AS label FROM trips_raw UNION SELECT unnest(['2023-01', '2023-02']))
    LEFT JOIN trips_raw ON source_month = label
    GROUP BY label
    UNION ALL
    SELECT 'total', NULL, count(*) FROM trips_raw
)
