SELECT source_month, count(*) AS raw_rows, count(*) FILTER (${is_clean}) AS clean_rows,
    coalesce(sum(fare_amount) FILTER (${is_clean}), 0) AS clean_fare_sum
FROM (
    SELECT * FROM trips_raw WHERE source_month <> '2022-12'
    UNION ALL
    SELECT *, '2022-12' FROM trip_file_dec
)
GROUP BY ALL
