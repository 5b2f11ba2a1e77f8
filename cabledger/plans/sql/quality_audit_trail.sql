SELECT 1 AS run_no, 'ingest' AS stage, '2023-01' AS step, count(*) AS row_count FROM trip_file_jan
UNION ALL
SELECT 1, 'transform', * FROM (WITH trips_raw AS (SELECT * FROM trip_file_jan) ${cleaning_counts})
UNION ALL
SELECT 2, 'ingest', '2023-01', count(*) FROM trip_file_jan HAVING count(*) = 0
UNION ALL
SELECT 2, 'ingest', '2023-02', count(*) FROM trip_file_feb
UNION ALL
SELECT 2, 'transform', * FROM (WITH trips_raw AS (${raw_union_months}) ${cleaning_counts})
