SELECT 'daily_summary' AS report, CAST(date AS VARCHAR) AS report_key,
    CAST(total_trips AS DOUBLE) AS trips, avg_fare_amount
FROM (${daily_summary})
UNION ALL
SELECT 'hourly_demand', CAST(hour_of_day AS VARCHAR), avg_trip_count_per_day, avg_fare_amount
FROM (${hourly_demand})
UNION ALL
SELECT 'pickup_location_ranking', CAST(pickup_location_id AS VARCHAR), total_trips, avg_fare_amount
FROM (${pickup_location_ranking})
UNION ALL
SELECT 'payment_type_breakdown', CAST(payment_type_code AS VARCHAR), total_trips, avg_fare_amount
FROM (${payment_type_breakdown})
