SELECT source_month, count(*) AS row_count, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    count(*) FILTER (airport_fee > 0) AS airport_fee_rows
FROM (${raw_union_months})
GROUP BY ALL
