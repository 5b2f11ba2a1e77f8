WITH trips_raw AS (${raw_union_months})
${export_reports}
