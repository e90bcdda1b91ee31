SELECT vehicle_id, date_snapshot,
    is_new_vehicle, is_live, is_current_fleet, is_vehicles_moved_b2b
FROM {{family_rows}}
