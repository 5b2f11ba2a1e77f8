SELECT decile, count(*) AS total_trips, min(total_amount) AS min_total,
    max(total_amount) AS max_total, sum(total_amount) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_pct
FROM (
    SELECT total_amount,
        ceil(10 * row_number() OVER (ORDER BY total_amount) / count(*) OVER ())::INTEGER AS decile
    FROM (${clean_trips})
)
GROUP BY decile
