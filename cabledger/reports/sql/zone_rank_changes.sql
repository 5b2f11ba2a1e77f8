WITH ranks AS (
    SELECT source_month, pulocationid AS pickup_location_id, count(*) AS total_trips,
        rank() OVER (PARTITION BY source_month ORDER BY count(*) DESC)::INTEGER AS zone_rank,
        dense_rank() OVER (ORDER BY source_month) AS month_no
    FROM (${clean_trips})
    GROUP BY source_month, pulocationid
)
SELECT later.* EXCLUDE (month_no), earlier.zone_rank AS previous_rank,
    earlier.zone_rank - later.zone_rank AS places_gained
FROM ranks AS later
LEFT JOIN ranks AS earlier ON earlier.month_no = later.month_no - 1
    AND earlier.pickup_location_id IS NOT DISTINCT FROM later.pickup_location_id
