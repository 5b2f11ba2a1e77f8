WITH counts AS (
    SELECT pulocationid, pickup_hour, pickup_date, count(*) AS trips
    FROM (${clean_trips})
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(pickup_date) FROM (${service_days}))) AS pickup_date
    FROM (SELECT DISTINCT pulocationid, pickup_hour FROM counts)
)
SELECT pulocationid AS pickup_location_id, pickup_date AS date, pickup_hour AS hour_of_day,
    coalesce(trips, 0) AS total_trips,
    avg(total_trips) OVER series AS usual_trips,
    (total_trips - usual_trips) / nullif(stddev_pop(total_trips) OVER series, 0) AS z_score
FROM grid
LEFT JOIN counts USING (pulocationid, pickup_hour, pickup_date)
WINDOW series AS (PARTITION BY pulocationid, pickup_hour)
QUALIFY total_trips >= 5 AND z_score > 4
