SELECT pulocationid AS pickup_location_id, count(*) AS total_trips,
    avg(100 * tip_amount / fare_amount) FILTER (payment_type = 1) AS avg_tip_pct
FROM (${clean_trips})
GROUP BY ALL
ORDER BY total_trips DESC, pickup_location_id NULLS LAST
LIMIT 20
