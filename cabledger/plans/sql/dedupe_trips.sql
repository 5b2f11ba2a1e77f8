SELECT * EXCLUDE (source_month), min(source_month) AS source_month, count(*) AS copies,
    count(DISTINCT source_month) AS months
FROM trips_raw
GROUP BY ALL
