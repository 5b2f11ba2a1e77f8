WITH pickups AS (
    SELECT pulocationid, pickup_date, tpep_pickup_datetime AS pickup,
        count(*) OVER (
            PARTITION BY pulocationid
            ORDER BY epoch_us(tpep_pickup_datetime) RANGE 3599999999 PRECEDING
        ) AS demand
    FROM (${clean_trips})
    WHERE pulocationid IS NOT NULL
)
SELECT pulocationid AS pickup_location_id, pickup_date AS date, count(*) AS total_trips,
    max(demand) AS peak_trips, first(pickup ORDER BY demand DESC, pickup) AS peak_end
FROM pickups
GROUP BY ALL
