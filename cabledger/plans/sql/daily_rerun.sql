WITH stored AS (SELECT * FROM trips_raw UNION ALL ${newly_loaded_rows}),
kept AS (SELECT * FROM stored WHERE ${is_clean}),
sizes AS (
    SELECT 'raw' AS output, count(*) AS row_count FROM stored
    UNION ALL
    SELECT 'clean', count(*) FROM kept
    UNION ALL
    SELECT 'daily_summary', count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) FROM kept
    UNION ALL
    SELECT 'hourly_demand', count(DISTINCT hour(tpep_pickup_datetime)) FROM kept
    UNION ALL
    SELECT 'pickup_location_ranking', least(count(*), 20)
    FROM (SELECT DISTINCT pulocationid FROM kept)
    UNION ALL
    SELECT 'payment_type_breakdown', count(*) FROM (SELECT DISTINCT payment_type FROM kept)
)
SELECT unnest([1, 2]) AS run_no, * FROM sizes
