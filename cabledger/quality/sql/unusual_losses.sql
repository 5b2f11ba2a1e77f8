WITH history AS (${judged_trips}),
offered AS (WITH trips_raw AS (${raw_union_months}) ${judged_trips}),
steps AS (
    SELECT source_month, count(*) AS raw_rows, unnest(range(1, 7))::INTEGER AS step_no
    FROM offered
    GROUP BY source_month
),
named AS (SELECT *, ${rule_names}[step_no] AS step FROM steps),
counted AS (
    SELECT *,
        (SELECT count(*) FROM offered
         WHERE offered.source_month = named.source_month AND outcome = step) AS removed,
        (SELECT coalesce(avg((outcome = step)::INTEGER), 0) FROM history) AS usual
    FROM named
)
SELECT source_month, step_no, step, raw_rows, removed,
    100 * removed / raw_rows AS removed_pct,
    100 * usual AS usual_pct,
    removed > 1.5 * raw_rows * usual
        AND removed > raw_rows * usual + 4 * sqrt(raw_rows * usual + 1) AS is_unusual
FROM counted
