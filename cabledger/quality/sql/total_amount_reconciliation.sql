WITH gaps AS (
    SELECT source_month, vendorid,
        CAST(round(total_amount * 100) AS BIGINT) - list_sum([
            CAST(round(coalesce(charge, 0) * 100) AS BIGINT)
            FOR charge IN [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, airport_fee
            ]
        ]) AS gap
    FROM trips_raw
)
SELECT source_month, vendorid, count(*) AS row_count, count(*) - count(gap) AS unchecked_rows,
    count(*) FILTER (gap <> 0) AS mismatched_rows,
    CAST(coalesce(sum(gap), 0) AS BIGINT) AS net_gap_cents,
    CAST(coalesce(max(abs(gap)), 0) AS BIGINT) AS max_gap_cents
FROM gaps
GROUP BY ALL
