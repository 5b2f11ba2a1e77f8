(
    fare_amount > 0
    AND trip_distance > 0
    AND passenger_count >= 1
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND ${duration} <= 180
    AND total_amount / trip_distance <= 100
)
