SELECT vehicle_id, date_snapshot, zid, location, b2x, b2x_previous, b2x_segment, customer,
    customer_previous, product_family, fleet_group, historical_operator_count, vehicle_age_days,
    is_live
FROM {{vehicle_mart}}
