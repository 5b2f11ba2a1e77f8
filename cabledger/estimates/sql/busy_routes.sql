SELECT pulocationid, dolocationid, count(*) AS estimated_trips,
    CAST(sum(count(*)) OVER () AS BIGINT) AS routed_trips
FROM (${clean_trips})
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY 500 * estimated_trips >= routed_trips
