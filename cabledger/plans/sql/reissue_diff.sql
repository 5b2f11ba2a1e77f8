SELECT *,
    CASE
        WHEN loaded_copies = 0 THEN 'added'
        WHEN reissued_copies = 0 THEN 'removed'
        ELSE 'recounted'
    END AS change
FROM (
    SELECT * EXCLUDE (is_loaded), count(*) FILTER (is_loaded) AS loaded_copies,
        count(*) FILTER (NOT is_loaded) AS reissued_copies
    FROM (
        SELECT * EXCLUDE (source_month), true AS is_loaded
        FROM trips_raw
        WHERE source_month = '2022-12'
        UNION ALL
        SELECT *, false FROM trip_file_dec
    )
    GROUP BY ALL
)
WHERE loaded_copies <> reissued_copies
