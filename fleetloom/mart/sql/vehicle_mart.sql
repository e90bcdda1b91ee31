SELECT date_snapshot, zid, vehicle_id, group_name AS fleetio_group, group_id AS fleetio_group_id,
    fleetio_group_ancestry, site_owner, site, city, city_short, state, state_short, supply_region,
    supply_region_short, city_is_launched, country, country_short, region, region_short,
    mega_region, mega_region_short, site_maintenance_type, timezone, location, original_location,
    b2x, b2x_previous, b2x_segment, customer, customer_previous, product_family, product,
    vehicle_sku, make, model, make_model, make_model_detail, is_in_investigation, fleet_group,
    fleet_group_finance, vehicle_status_name AS fleetio_status, type_name AS fleetio_type,
    archived_at AS archived_at_utc, is_archived, nullif(vin, '') AS vin,
    nullif(supplier_serial_number, '') AS frame_serial_number, nullif(COLUMNS('^iot_'), ''),
    historically_current AS current_assignment, COLUMNS('^vehicle_.*_at$') AS '\0_utc',
    fleetio_operator, contact_id, operators AS historical_operator_count, assembly_date,
    vehicle_age_days, write_off_date, write_off_type, vehicle_assignment_id, meter_unit,
    COLUMNS('_uptime_'), is_new_vehicle, is_live, is_current_fleet, is_vehicles_moved_b2b
FROM {{segmented_rows}}
NATURAL JOIN (SELECT DISTINCT * FROM {{last_known_customer}})
NATURAL JOIN (
    SELECT DISTINCT vehicle_id, date_snapshot, loaded_at, operators, product_family,
        is_vehicles_moved_b2b
    FROM {{family_rows}}
)
