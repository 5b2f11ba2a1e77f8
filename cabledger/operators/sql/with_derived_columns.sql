SELECT *,
    ${duration} AS trip_duration_minutes,
    round(total_amount / nullif(trip_distance, 0) * 10000) / 10000 AS cost_per_mile,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM trips_raw
