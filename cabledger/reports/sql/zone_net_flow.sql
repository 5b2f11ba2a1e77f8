WITH trips AS (${clean_trips}),
ends AS (
    SELECT pulocationid AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        -1 AS cabs
    FROM trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM trips
)
SELECT location_id, hour_start, count(*) FILTER (cabs < 0) AS pickups,
    count(*) FILTER (cabs > 0) AS dropoffs, CAST(sum(cabs) AS BIGINT) AS net_inflow,
    CAST(sum(sum(cabs)) OVER (
        PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start
    ) AS BIGINT) AS day_balance
FROM ends
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
