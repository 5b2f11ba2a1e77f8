WITH distinct_rows AS (
    SELECT * EXCLUDE (source_month), count(*) AS copies FROM trips_raw GROUP BY ALL
),
numbered AS (
    SELECT *,
        row_number() OVER (ride ORDER BY fare_amount DESC)
            <= count(*) FILTER (fare_amount < 0) OVER ride AS is_reversed,
        round(fare_amount * 100)::BIGINT AS cents
    FROM distinct_rows
    WHERE ${is_clean} OR fare_amount < 0
    WINDOW ride AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
            pulocationid, dolocationid, abs(fare_amount)
    )
)
SELECT tpep_pickup_datetime::DATE AS date,
    sum(copies)::BIGINT AS clean_trips,
    sum(copies - 1)::BIGINT AS repeated_trips,
    count(*) FILTER (is_reversed) AS reversed_trips,
    count(*) FILTER (NOT is_reversed) AS settled_trips,
    sum(copies * cents)::BIGINT AS clean_fare_cents,
    sum(if(is_reversed, 0, cents))::BIGINT AS settled_fare_cents
FROM numbered
WHERE fare_amount > 0
GROUP BY ALL
