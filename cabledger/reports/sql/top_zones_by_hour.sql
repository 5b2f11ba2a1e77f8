SELECT hour_of_day,
    CAST(row_number() OVER (
        PARTITION BY hour_of_day ORDER BY total_trips DESC, pickup_location_id NULLS LAST
    ) AS INTEGER) AS "position",
    pickup_location_id, zone_name, total_trips,
    100 * total_trips / sum(total_trips) OVER (PARTITION BY hour_of_day) AS share_pct
FROM (
    SELECT pickup_hour AS hour_of_day, pulocationid AS pickup_location_id, count(*) AS total_trips
    FROM (${clean_trips})
    GROUP BY ALL
)
LEFT JOIN zone_lookup ON locationid = pickup_location_id
QUALIFY "position" <= 20
