WITH comparable AS (
    SELECT * REPLACE (
        epoch(tpep_pickup_datetime) AS tpep_pickup_datetime,
        epoch(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
        if(store_and_fwd_flag IS NOT NULL, dense_rank() OVER (ORDER BY store_and_fwd_flag), NULL)
            AS store_and_fwd_flag
    )
    FROM trips_raw
),
doubles AS (SELECT source_month, CAST(COLUMNS(* EXCLUDE (source_month)) AS DOUBLE) FROM comparable)
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(value) FILTER (column_name <> 'store_and_fwd_flag') AS min_value,
    max(value) FILTER (column_name <> 'store_and_fwd_flag') AS max_value
FROM doubles UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
GROUP BY ALL
