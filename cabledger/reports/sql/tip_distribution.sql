SELECT source_month, CAST(least(100 * tip // fare // 5 * 5, 50) AS INTEGER) AS tip_band,
    count(*) AS total_trips, count(*) FILTER (tip = 0) AS zero_tip_trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_pct
FROM (
    SELECT source_month, TRY_CAST(round(tip_amount * 100) AS BIGINT) AS tip,
        TRY_CAST(round(fare_amount * 100) AS BIGINT) AS fare
    FROM (${clean_trips})
    WHERE payment_type = 1
)
WHERE tip >= 0 AND fare >= 1
GROUP BY source_month, tip_band
