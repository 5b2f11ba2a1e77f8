WITH both_sides AS (
    SELECT *, false AS is_reissued FROM trips_raw
    UNION ALL
    SELECT *, '2022-12', true FROM trip_file_dec
)
SELECT * EXCLUDE (is_reissued),
    CASE
        WHEN NOT is_reissued THEN 'kept'
        WHEN bool_and(is_reissued) OVER trip THEN 'inserted'
        ELSE 'matched'
    END AS change
FROM both_sides
WINDOW trip AS (
    PARTITION BY source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        pulocationid, dolocationid, fare_amount
)
QUALIFY NOT bool_or(is_reissued) OVER trip OR row_number() OVER (
    trip ORDER BY is_reissued DESC, total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST,
        trip_distance DESC NULLS LAST, ratecodeid DESC NULLS LAST,
        store_and_fwd_flag DESC NULLS LAST,
        payment_type DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
        tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
        improvement_surcharge DESC NULLS LAST,
        congestion_surcharge DESC NULLS LAST, airport_fee DESC NULLS LAST
) = 1
