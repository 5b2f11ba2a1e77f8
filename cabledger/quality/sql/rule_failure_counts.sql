SELECT CAST(n AS INTEGER) AS step_no, ${rule_names}[n] AS step,
    count(failures) FILTER (verdict) AS kept,
    count(failures) FILTER (NOT verdict) AS failed_value,
    count(failures) FILTER (verdict IS NULL) AS failed_missing,
    count(failures) FILTER (verdict IS NOT TRUE AND failures = 1) AS failed_only_this
FROM range(1, 7) AS numbers(n)
LEFT JOIN (
    SELECT unnest(range(1, 7)) AS n, unnest(verdicts) AS verdict, len(failed) AS failures
    FROM (${judged_trips})
) USING (n)
GROUP BY n
