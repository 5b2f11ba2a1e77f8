WITH steps AS (
    SELECT CAST(n AS INTEGER) AS step_no, ${rule_names}[n] AS step,
        (SELECT count(*) FROM trips_raw) AS raw_rows
    FROM range(1, 7) AS numbers(n)
)
SELECT step_no, step, count(outcome) AS removed,
    if(raw_rows > 0, 100 * removed / raw_rows, 0) AS removed_pct,
    CAST(raw_rows - sum(removed) OVER (ORDER BY step_no) AS BIGINT) AS remaining
FROM steps
LEFT JOIN (${judged_trips}) ON outcome = step
GROUP BY step_no, step, raw_rows
