SELECT date_trunc('week', date_snapshot)::DATE AS week_start, country_short, b2x_segment, customer,
    count(DISTINCT vehicle_id) AS vehicles, count(*) AS due_rows,
    count(*) FILTER (customer_uptime_numerator) AS up_rows, up_rows / due_rows AS uptime
FROM {{segmented_rows}}
WHERE b2x = 'B2B' AND customer_uptime_denominator
GROUP BY week_start, country_short, b2x_segment, customer
