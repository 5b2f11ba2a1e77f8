WITH marked AS (
    SELECT vendorid, pulocationid, dolocationid, trip_distance, total_amount,
        tpep_pickup_datetime AS pickup,
        (epoch(pickup - lag(pickup) OVER alike) <= 60) IS NOT TRUE AS opens
    FROM (${clean_trips})
    WINDOW alike AS (
        PARTITION BY vendorid, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY tpep_pickup_datetime
    )
),
grouped AS (
    SELECT * EXCLUDE (opens), max(pickup) FILTER (opens) OVER (
        PARTITION BY vendorid, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY pickup
    ) AS first_pickup
    FROM marked
)
SELECT * EXCLUDE (pickup), max(pickup) AS last_pickup, count(*) AS records
FROM grouped
GROUP BY ALL
HAVING count(DISTINCT pickup) > 1
