SELECT *, least(charges, reversals) AS canceled, reversals - canceled AS unmatched
FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(fare_amount) AS fare,
        count(*) FILTER (fare_amount > 0) AS charges, count(*) FILTER (fare_amount < 0) AS reversals
    FROM trips_raw
    GROUP BY ALL
)
WHERE reversals > 0
