SELECT coalesce(origin.borough, 'Unknown') AS pickup_borough,
    coalesce(destination.borough, 'Unknown') AS dropoff_borough,
    count(*) AS total_trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_pct,
    avg(fare_amount) AS avg_fare_amount,
    count(*) FILTER ('Airport' IN (origin.service_zone, destination.service_zone)) AS airport_trips,
    count(*) FILTER (origin.locationid IS NULL OR destination.locationid IS NULL) AS unlisted_trips
FROM (${clean_trips})
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
GROUP BY pickup_borough, dropoff_borough
