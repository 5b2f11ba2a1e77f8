SELECT '2023-01' AS source_month, 'loaded' AS status, count(*) AS file_rows, 0 AS bad_rows,
    count(*) AS stored_rows
FROM trip_file_jan
UNION ALL
SELECT '2023-03', if(count(bad_columns) = 0, 'loaded', 'failed'), count(*), count(bad_columns),
    if(count(bad_columns) = 0, count(*), 0)
FROM (${load_text_month})
