SELECT pickup_month, count(*) AS total_trips,
    count(*) FILTER (source_month <> pickup_month) AS moved_trips,
    count(DISTINCT source_month) AS source_months, count(DISTINCT pickup_date) AS active_days
FROM (SELECT *, strftime(pickup_date, '%Y-%m') AS pickup_month FROM (${clean_trips}))
GROUP BY ALL
