SELECT pickup_date AS date,
    count(*) FILTER (payment_type = 1) AS credit_card,
    count(*) FILTER (payment_type = 2) AS cash,
    count(*) FILTER (payment_type = 3) AS no_charge,
    count(*) FILTER (payment_type = 4) AS dispute,
    count(*) FILTER (payment_type = 5) AS "unknown",
    count(*) FILTER ((payment_type BETWEEN 1 AND 5) IS NOT TRUE) AS other,
    count(*) AS total_trips,
    100 * cash / total_trips AS cash_pct
FROM (${clean_trips})
GROUP BY pickup_date
