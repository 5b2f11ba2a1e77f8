WITH trips AS (${clean_trips}),
boxes AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(fare_amount))[(count(*) + 3) // 4] AS fare_q1,
        list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS fare_q3
    FROM trips
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT pulocationid, dolocationid, tpep_pickup_datetime, trip_distance, fare_amount,
    fare_q1, fare_q3,
    CASE
        WHEN fare_amount < fare_q1 - 3 * (fare_q3 - fare_q1) - 0.001 THEN 'low'
        WHEN fare_amount > fare_q3 + 3 * (fare_q3 - fare_q1) + 0.001 THEN 'high'
    END AS side
FROM trips
JOIN boxes USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
