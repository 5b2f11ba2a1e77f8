WITH usual AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(passenger_count))[(count(*) + 1) // 2] AS passengers,
        list_sort(list(trip_distance))[(count(*) + 1) // 2] AS miles,
        list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS minutes,
        count(*) AS route_trips
    FROM (${clean_trips})
    GROUP BY pulocationid, dolocationid
),
mended AS (
    SELECT judged.* EXCLUDE (verdicts, outcome) REPLACE (
        if(verdicts[2], trip_distance, miles) AS trip_distance,
        if(verdicts[3], passenger_count, passengers) AS passenger_count,
        if(
            verdicts[4] AND verdicts[5],
            tpep_dropoff_datetime,
            tpep_pickup_datetime + to_minutes(minutes)
        ) AS tpep_dropoff_datetime
    ), route_trips
    FROM (${judged_trips}) AS judged JOIN usual USING (pulocationid, dolocationid)
    WHERE outcome <> 'clean'
)
SELECT * EXCLUDE (failed, route_trips), array_to_string(failed, ',') AS failed_rules, route_trips
FROM (WITH trips_raw AS (FROM mended) ${clean_trips})
