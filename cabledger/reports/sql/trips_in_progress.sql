WITH trips AS (${clean_trips}),
changes AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS change FROM trips
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM trips
    UNION ALL
    SELECT date_trunc('day', tpep_dropoff_datetime), 0 FROM trips
),
levels AS (
    SELECT instant, CAST(sum(sum(change)) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM changes
    GROUP BY instant
)
SELECT CAST(instant AS DATE) AS date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY date ORDER BY under_way DESC, instant) = 1
