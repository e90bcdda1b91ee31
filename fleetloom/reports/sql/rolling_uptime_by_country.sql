WITH daily AS (
    SELECT country_short, date_snapshot, count(*) FILTER (customer_uptime_denominator) AS due_rows,
        count(*) FILTER (customer_uptime_numerator) AS up_rows
    FROM {{segmented_rows}}
    GROUP BY ALL
)
SELECT d.*,
    sum(p.up_rows) FILTER (d.date_snapshot - p.date_snapshot < 7)
        / nullif(sum(p.due_rows) FILTER (d.date_snapshot - p.date_snapshot < 7), 0) AS uptime_7d,
    sum(p.up_rows) / nullif(sum(p.due_rows), 0) AS uptime_28d
FROM daily AS d
JOIN daily AS p
    ON p.country_short = d.country_short AND d.date_snapshot - p.date_snapshot BETWEEN 0 AND 27
GROUP BY ALL
