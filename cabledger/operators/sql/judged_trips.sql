SELECT *,
    [
        fare_amount > 0,
        trip_distance > 0,
        passenger_count >= 1,
        tpep_dropoff_datetime > tpep_pickup_datetime,
        ${duration} <= 180,
        if(trip_distance <> 0, total_amount / trip_distance <= 100, NULL)
    ] AS verdicts,
    [${rule_names}[n] FOR n IN range(1, 7) IF verdicts[n] IS NOT TRUE] AS failed,
    coalesce(failed[1], 'clean') AS outcome
FROM trips_raw
