SELECT source_month, vendorid, outcome, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source_month, vendorid) AS pct
FROM (${judged_trips})
GROUP BY source_month, vendorid, outcome
