SELECT pickup_date AS date, ${daily_measures}
FROM (${clean_trips})
GROUP BY ALL
ORDER BY date
