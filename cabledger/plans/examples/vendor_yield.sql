-- An example of a user's report, in Spark SQL: how much of what each vendor delivers survives
-- cleaning. Both tables are summed up before they meet.
WITH delivered AS (
    SELECT source_month, vendorid, count(*) AS raw_rows
    FROM raw_trips
    GROUP BY source_month, vendorid
),
kept AS (
    SELECT source_month, vendorid, count(*) AS clean_rows, avg(fare_amount) AS avg_fare_amount
    FROM clean_trips
    GROUP BY source_month, vendorid
)
SELECT
    delivered.source_month,
    delivered.vendorid,
    raw_rows,
    coalesce(clean_rows, 0) AS clean_rows,
    100D * coalesce(clean_rows, 0) / raw_rows AS clean_pct,
    avg_fare_amount
FROM delivered
LEFT JOIN kept
    ON delivered.source_month = kept.source_month AND delivered.vendorid <=> kept.vendorid
ORDER BY source_month, vendorid;
