SELECT source_month, vendorid, count(*) AS raw_rows, count(*) FILTER (${is_clean}) AS clean_rows,
    100 * clean_rows / raw_rows AS clean_pct,
    avg(fare_amount) FILTER (${is_clean}) AS avg_fare_amount
FROM trips_raw
GROUP BY source_month, vendorid
