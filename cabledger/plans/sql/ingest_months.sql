WITH files AS (
    SELECT '2023-01' AS source_month, count(*) AS month_rows FROM trip_file_jan
    UNION ALL
    SELECT '2023-02', count(*) FROM trip_file_feb
)
SELECT 1 AS run_no, source_month, 'loaded' AS action, month_rows AS rows_added, month_rows,
    CAST(sum(month_rows) OVER (ORDER BY source_month) AS BIGINT) AS table_rows
FROM files
UNION ALL
SELECT 2, source_month, if(month_rows > 0, 'skipped', 'loaded'), 0, month_rows,
    CAST(sum(month_rows) OVER () AS BIGINT)
FROM files
