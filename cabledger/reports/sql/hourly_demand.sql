SELECT pickup_hour AS hour_of_day,
    round(count(*) / count(DISTINCT pickup_date), 2) AS avg_trip_count_per_day,
    round(fsum(fare_amount / trips_that_day) / count(DISTINCT pickup_date), 2) AS avg_fare_amount
FROM (
    SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_hour) AS trips_that_day
    FROM (${clean_trips})
)
GROUP BY ALL
ORDER BY hour_of_day
