SELECT vehicle_id, snapshot_date, loaded_at, vehicle_name, group_id, contact_id, vehicle_status_name,
    min(snapshot_date) OVER (PARTITION BY vehicle_id) AS first_date
FROM vehicle_daily_snapshot
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
