SELECT
    list_max([band FOR band IN [0, 1, 2, 5, 10, 20, 100] IF band <= trip_distance])
        AS band_from_miles,
    pickup_hour AS hour_of_day, count(*) AS total_trips,
    avg(total_amount / trip_distance) AS avg_cost_per_mile,
    sum(trip_distance) / (sum(epoch(tpep_dropoff_datetime - tpep_pickup_datetime)) / 3600)
        AS speed_mph
FROM (${clean_trips})
GROUP BY ALL
