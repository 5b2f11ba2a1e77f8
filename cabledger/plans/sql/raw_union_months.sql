SELECT *, '2023-01' AS source_month FROM trip_file_jan
UNION ALL
SELECT * REPLACE (
    CAST(round_even(passenger_count, 0) AS BIGINT) AS passenger_count,
    CAST(round_even(ratecodeid, 0) AS BIGINT) AS ratecodeid
), '2023-02'
FROM trip_file_feb
