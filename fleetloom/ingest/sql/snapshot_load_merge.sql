SELECT vehicle_id, snapshot_date, vehicle_name, group_id, contact_id, historically_current,
    vehicle_status_name, loaded_at,
    min(loaded_at) OVER (PARTITION BY vehicle_id, snapshot_date) AS first_loaded_at
FROM vehicle_daily_snapshot
QUALIFY row_number() OVER (PARTITION BY vehicle_id, snapshot_date ORDER BY loaded_at DESC) = 1
