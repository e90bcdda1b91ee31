SELECT vehicle_id, date_snapshot,
    customer_uptime_numerator, customer_uptime_denominator,
    true_uptime_numerator, true_uptime_denominator
FROM {{real_rows}}
