WITH marked AS (
    SELECT pulocationid AS pickup_location_id, tpep_pickup_datetime AS pickup,
        (epoch(pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup)) <= 900)
            IS NOT TRUE AS opens
    FROM (${clean_trips})
    WHERE pulocationid IS NOT NULL
)
SELECT pickup_location_id, first_pickup, max(pickup) AS last_pickup, count(*) AS total_trips
FROM (
    SELECT *,
        max(pickup) FILTER (opens) OVER (PARTITION BY pickup_location_id ORDER BY pickup)
            AS first_pickup
    FROM marked
)
GROUP BY ALL
