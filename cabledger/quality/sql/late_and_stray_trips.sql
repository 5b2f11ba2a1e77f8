SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    CASE
        WHEN pickup_month IS NULL THEN 'unknown'
        WHEN pickup_month < source_month THEN 'late'
        WHEN pickup_month > source_month THEN 'ahead'
        ELSE 'in_month'
    END AS timing,
    count(*) AS raw_rows, count(*) FILTER (${is_clean}) AS clean_rows
FROM trips_raw
GROUP BY source_month, pickup_month
