SELECT DISTINCT * EXCLUDE (source_month) FROM trips_raw
