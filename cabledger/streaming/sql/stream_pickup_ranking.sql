SELECT
    row_number() OVER (ORDER BY total_trips DESC, pickup_location_id NULLS LAST)::INTEGER
        AS "position",
    *
FROM (${pickup_location_ranking})
