SELECT step, removed AS row_count FROM (${quality_waterfall})
UNION ALL
SELECT 'raw_rows', count(*) FROM trips_raw
UNION ALL
SELECT 'total_removed', count(*) FROM trips_raw WHERE ${is_clean} IS NOT TRUE
UNION ALL
SELECT 'clean_rows', count(*) FROM trips_raw WHERE ${is_clean}
