SELECT source_month, newly_added, count(*) AS clean_rows,
    CAST(sum(${duration}) AS BIGINT) AS total_minutes,
    CAST(min(tpep_pickup_datetime) AS DATE) AS first_date,
    CAST(max(tpep_pickup_datetime) AS DATE) AS last_date
FROM (
    SELECT *, false AS newly_added FROM trips_raw
    UNION ALL
    SELECT *, true FROM (${newly_loaded_rows})
)
WHERE ${is_clean}
GROUP BY ALL
