WITH days AS (
    SELECT pickup_date AS date, count(*) AS total_trips FROM (${clean_trips}) GROUP BY ALL
)
SELECT today.date, today.total_trips,
    sum(today.total_trips) OVER (ORDER BY today.date RANGE INTERVAL 6 DAY PRECEDING) / 7
        AS avg_trips_7d,
    100 * (today.total_trips - earlier.total_trips) / earlier.total_trips AS week_change_pct,
    CAST(sum(today.total_trips) OVER (
        PARTITION BY date_trunc('month', today.date) ORDER BY today.date
    ) AS BIGINT) AS month_to_date_trips
FROM days AS today
LEFT JOIN days AS earlier ON earlier.date = today.date - 7
