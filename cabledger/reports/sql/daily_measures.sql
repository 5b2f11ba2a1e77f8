count(*) AS total_trips,
round(avg(fare_amount), 2) AS avg_fare_amount,
round(avg(${duration}), 2) AS avg_trip_duration_minutes,
round(avg(trip_distance), 2) AS avg_trip_distance_miles
