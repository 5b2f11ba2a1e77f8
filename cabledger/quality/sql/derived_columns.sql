SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
    trip_duration_minutes, cost_per_mile, pickup_date, pickup_hour
FROM (${with_derived_columns})
