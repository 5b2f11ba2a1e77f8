SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(back) AS window_start,
    coalesce(borough, 'Unknown') AS borough,
    count(*) AS total_trips,
    avg(fare_amount) AS avg_fare_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (${clean_trips}))
LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY ALL
