WITH used AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup,
        rank() OVER (ORDER BY pickup) - 1 AS earlier, count(*) OVER (ORDER BY pickup) AS so_far
    FROM trips_raw
    WHERE vendorid IS NOT NULL AND pickup IS NOT NULL
)
SELECT vendorid, lag(pickup) OVER history AS gap_start, pickup AS gap_end,
    epoch(gap_end - gap_start) AS gap_seconds,
    earlier - lag(so_far) OVER history AS other_vendor_trips
FROM used
WINDOW history AS (PARTITION BY vendorid ORDER BY pickup)
QUALIFY gap_seconds > 3600
