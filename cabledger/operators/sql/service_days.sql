SELECT DISTINCT pickup_date
FROM (${clean_trips})
WHERE strftime(pickup_date, '%Y-%m') = source_month
