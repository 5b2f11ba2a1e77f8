WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM trip_file_mar),
fields AS (
    SELECT line, name, nullif(regexp_replace(given, '^ +| +$', '', 'g'), '') AS text,
        list_position([
            'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
            'trip_distance', 'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type',
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'
        ], name) AS place,
        CASE
            WHEN name LIKE '%datetime' THEN text >= '0001' AND length(text) = 19
                AND coalesce(strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') = text
            WHEN name LIKE '%id' OR name IN ('passenger_count', 'payment_type')
                THEN regexp_full_match(text, '[+-]?[0-9]{1,18}')
            ELSE regexp_full_match(text, '[+-]?[0-9]{1,18}([.][0-9]+)?')
        END AS readable
    FROM numbered UNPIVOT (given FOR name IN (COLUMNS(* EXCLUDE (line, store_and_fwd_flag))))
),
records AS (
    SELECT line, map(list(name), list(if(readable, text, NULL))) AS good,
        string_agg(name, ',' ORDER BY place) FILTER (NOT readable) AS bad_columns
    FROM fields
    GROUP BY line
)
SELECT CAST(good['vendorid'] AS BIGINT) AS vendorid,
    CAST(good['tpep_pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(good['tpep_dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(good['passenger_count'] AS BIGINT) AS passenger_count,
    CAST(good['trip_distance'] AS DOUBLE) AS trip_distance,
    CAST(good['ratecodeid'] AS BIGINT) AS ratecodeid,
    store_and_fwd_flag,
    CAST(good['pulocationid'] AS BIGINT) AS pulocationid,
    CAST(good['dolocationid'] AS BIGINT) AS dolocationid,
    CAST(good['payment_type'] AS BIGINT) AS payment_type,
    CAST(good['fare_amount'] AS DOUBLE) AS fare_amount,
    CAST(good['extra'] AS DOUBLE) AS extra,
    CAST(good['mta_tax'] AS DOUBLE) AS mta_tax,
    CAST(good['tip_amount'] AS DOUBLE) AS tip_amount,
    CAST(good['tolls_amount'] AS DOUBLE) AS tolls_amount,
    CAST(good['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
    CAST(good['total_amount'] AS DOUBLE) AS total_amount,
    CAST(good['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge,
    CAST(good['airport_fee'] AS DOUBLE) AS airport_fee,
    '2023-03' AS source_month,
    bad_columns
FROM numbered
LEFT JOIN records USING (line)
