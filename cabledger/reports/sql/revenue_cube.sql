SELECT CAST(grouping(source_month, vendorid, payment_type) AS INTEGER) AS level,
    source_month, vendorid, payment_type, count(*) AS total_trips,
    CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS revenue_cents,
    CAST(sum(CAST(round(coalesce(tip_amount, 0) * 100) AS BIGINT)) AS BIGINT) AS tip_cents
FROM (${clean_trips})
GROUP BY CUBE (source_month, vendorid, payment_type)
HAVING count(*) > 0
