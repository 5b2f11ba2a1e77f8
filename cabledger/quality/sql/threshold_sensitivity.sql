WITH pairs AS (
    SELECT *, unnest([25, 50, 100, 200]) AS max_cost_per_mile
    FROM (SELECT unnest([60, 120, 180, 240, 360]) AS max_minutes)
),
valid AS (
    SELECT fare_amount, ${duration} AS duration, total_amount / trip_distance AS cost
    FROM (${judged_trips})
    WHERE verdicts[1] AND verdicts[2] AND verdicts[3] AND verdicts[4]
)
SELECT max_minutes, max_cost_per_mile, count(fare_amount) AS kept_trips,
    coalesce(100 * count(fare_amount) / (SELECT nullif(count(*), 0) FROM trips_raw), 0) AS kept_pct,
    avg(fare_amount) AS avg_fare_amount
FROM pairs
LEFT JOIN valid ON duration <= max_minutes AND cost <= max_cost_per_mile
GROUP BY max_minutes, max_cost_per_mile
