WITH RECURSIVE routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM (${clean_trips})
    WHERE pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
),
locations AS (
    SELECT location_id, first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination
    FROM (SELECT pulocationid AS location_id FROM routes UNION SELECT dolocationid FROM routes)
    LEFT JOIN routes ON pulocationid = location_id
    GROUP BY location_id
),
links AS (
    SELECT unnest([location_id, main_destination]) AS here,
        unnest([main_destination, location_id]) AS there
    FROM locations
    WHERE main_destination IS NOT NULL
),
connected(location_id, other) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT location_id, there FROM connected JOIN links ON here = other
)
SELECT location_id, main_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM locations
JOIN connected USING (location_id)
GROUP BY ALL
