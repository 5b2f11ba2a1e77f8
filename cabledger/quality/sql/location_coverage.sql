WITH locations AS (
    SELECT pulocationid AS id FROM trips_raw
    UNION SELECT dolocationid FROM trips_raw
    UNION SELECT locationid FROM zone_lookup
),
uses AS (SELECT unnest([pulocationid, dolocationid]) AS used, source_month FROM trips_raw)
SELECT id AS location_id,
    zone_name,
    locationid IS NOT NULL AS is_listed,
    (SELECT count(*) FROM trips_raw WHERE pulocationid IS NOT DISTINCT FROM id) AS pickups,
    (SELECT count(*) FROM trips_raw WHERE dolocationid IS NOT DISTINCT FROM id) AS dropoffs,
    (SELECT min(source_month) FROM uses WHERE used IS NOT DISTINCT FROM id) AS first_month,
    (SELECT max(source_month) FROM uses WHERE used IS NOT DISTINCT FROM id) AS last_month
FROM locations LEFT JOIN zone_lookup ON id = locationid
