SELECT vehicle_sku, make_model, vehicle_age_days // 180 AS age_band,
    count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (true_uptime_denominator) AS due_rows,
    count(*) FILTER (true_uptime_numerator) AS up_rows, up_rows / nullif(due_rows, 0) AS uptime
FROM {{segmented_rows}}
WHERE is_current_fleet
GROUP BY vehicle_sku, make_model, age_band
