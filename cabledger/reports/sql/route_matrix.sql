SELECT pulocationid, dolocationid, count(*) AS total_trips, avg(fare_amount) AS avg_fare_amount,
    list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM (${clean_trips})
GROUP BY ALL
