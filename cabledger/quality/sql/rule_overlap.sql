SELECT if(failed = [], 'none', array_to_string(failed, ',')) AS failed_rules,
    CAST(len(failed) AS INTEGER) AS rules_failed, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM (${judged_trips})
GROUP BY failed
