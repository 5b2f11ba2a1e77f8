WITH measured AS (
    SELECT source_month AS month,
        unnest(['fare_amount', 'trip_distance', 'duration']) AS measure,
        unnest([fare_amount, trip_distance, trip_duration_minutes]) AS x
    FROM (${clean_trips})
),
months AS (
    SELECT month AS source_month, lag(month) OVER (ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT month FROM measured)
),
compared AS (
    SELECT *, unnest([source_month, previous_month]) AS month
    FROM months
    WHERE previous_month IS NOT NULL
),
counted AS (
    SELECT source_month, measure, previous_month, x,
        count(*) FILTER (month = source_month) AS now,
        count(*) FILTER (month = previous_month) AS earlier
    FROM compared JOIN measured USING (month)
    GROUP BY ALL
),
shares AS (
    SELECT *,
        sum(now) OVER (pair ORDER BY x) / sum(now) OVER pair AS share,
        sum(earlier) OVER (pair ORDER BY x) / sum(earlier) OVER pair AS previous_share
    FROM counted
    WINDOW pair AS (PARTITION BY source_month, measure)
)
SELECT source_month, measure, previous_month,
    sum(x * now) / sum(now) AS mean_value,
    sum(x * earlier) / sum(earlier) AS previous_mean,
    max(abs(share - previous_share)) AS max_share_gap
FROM shares
GROUP BY ALL
