WITH trips AS (${clean_trips}),
waits AS (
    SELECT ended.dolocationid AS location_id,
        CAST(hour(ended.tpep_dropoff_datetime) AS INTEGER) AS hour_of_day,
        epoch(started.tpep_pickup_datetime - ended.tpep_dropoff_datetime) AS wait
    FROM trips AS ended
    ASOF LEFT JOIN trips AS started ON ended.dolocationid = started.pulocationid
        AND ended.tpep_dropoff_datetime < started.tpep_pickup_datetime
)
SELECT location_id, hour_of_day, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS "matched",
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
WHERE location_id IS NOT NULL
GROUP BY ALL
