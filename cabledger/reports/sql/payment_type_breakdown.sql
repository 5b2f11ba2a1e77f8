SELECT payment_type AS payment_type_code,
    CASE payment_type
        WHEN 1 THEN 'Credit Card'
        WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No Charge'
        WHEN 4 THEN 'Dispute'
        WHEN 5 THEN 'Unknown'
        ELSE 'Other'
    END AS payment_type_label,
    count(*) AS total_trips,
    round(avg(fare_amount), 2) AS avg_fare_amount,
    round(avg(total_amount), 2) AS avg_total_amount
FROM (${clean_trips})
GROUP BY ALL
ORDER BY total_trips DESC, payment_type_code NULLS LAST
