WITH days AS (${service_days}),
used AS (SELECT * FROM (${clean_trips}) JOIN days USING (pickup_date)),
grid AS (
    SELECT CAST(n // 24 + 1 AS INTEGER) AS weekday, CAST(n % 24 AS INTEGER) AS hour_of_day,
        (SELECT count(*) FROM days WHERE isodow(pickup_date) = n // 24 + 1) AS service_days
    FROM range(168) AS hours(n)
)
SELECT weekday, hour_of_day, service_days, count(pickup_date) AS total_trips,
    count(pickup_date) / nullif(service_days, 0) AS avg_trips_per_day,
    avg(fare_amount) AS avg_fare_amount
FROM grid
LEFT JOIN used ON isodow(pickup_date) = weekday AND pickup_hour = hour_of_day
GROUP BY weekday, hour_of_day, service_days
