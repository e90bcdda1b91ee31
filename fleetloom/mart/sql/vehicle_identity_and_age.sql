SELECT vehicle_id, date_snapshot,
    nullif(vin, '') AS vin, nullif(supplier_serial_number, '') AS frame_serial_number,
    nullif(COLUMNS('^iot_'), ''), is_archived, vehicle_age_days
FROM {{real_rows}}
