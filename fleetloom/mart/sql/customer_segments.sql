SELECT vehicle_id, date_snapshot,
    b2x, customer, b2x_segment, fleetio_operator
FROM {{segmented_rows}}
