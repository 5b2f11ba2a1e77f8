SELECT CAST(tpep_pickup_datetime AS DATE) AS date, ${daily_measures},
    CASE
        WHEN bool_and(is_new) THEN 'new'
        WHEN bool_or(is_new) THEN 'amended'
        ELSE 'unchanged'
    END AS change
FROM (
    SELECT * EXCLUDE (source_month), false AS is_new FROM trips_raw
    UNION ALL
    SELECT *, true FROM trip_file_jan
)
WHERE ${is_clean}
GROUP BY ALL
