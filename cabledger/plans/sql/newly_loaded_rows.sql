SELECT * FROM (${raw_union_months}) WHERE source_month NOT IN (SELECT source_month FROM trips_raw)
