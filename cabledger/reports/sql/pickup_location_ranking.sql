SELECT pulocationid AS pickup_location_id, count(*) AS total_trips,
    round(avg(fare_amount), 2) AS avg_fare_amount
FROM (${clean_trips})
GROUP BY ALL
ORDER BY total_trips DESC, pickup_location_id NULLS LAST
LIMIT 20
