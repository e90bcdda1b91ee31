-- The snapshot rows that belong in the mart, with the mart columns that need no other table.
SELECT *, vehicle_name AS zid,
    coalesce(MAP {
        'B2B|Rent': 'Rent', 'B2B|RTO': 'RTO', 'B2B|Buffer-Paid': 'Buffer', 'B2B|Buy': 'Sale',
        'B2B|Buy-Maintenance': 'Sale & Maintenance Contract', 'B2B|Maintenance': 'Maintenance Only'
    }[type_name], 'Not Allocated') AS product,
    CASE
        WHEN make IN ('Vantrel', 'Okkiro', 'Sola Brenna') THEN 'Moped'
        WHEN make IN ('Haulvex', 'Karvold', 'Mulwright', 'Tonnick', 'Brakket', 'Lastrup Rad',
            'Portavix', 'Grendolo') THEN 'Cargo Bike'
        ELSE 'Bike'
    END AS vehicle_sku,
    make || ' ' || model AS make_model_detail,
    if(vehicle_sku <> 'Bike' OR make IN ('Pedalon', 'NIMBO'), make_model_detail, 'Third Party Bike')
        AS make_model,
    archived_at IS NOT NULL AS is_archived,
    if(assembly_date <= DATE '2024-06-30', DATE '2024-06-30' - assembly_date, NULL)
        AS vehicle_age_days,
    CASE historically_current WHEN true THEN contact_full_name WHEN false THEN 'Unassigned' END
        AS fleetio_operator,
    (customer <> 'BrindlevoNoMaintenance') IS TRUE AS serviced,
    serviced AND NOT starts_with(vehicle_name, 'ACJ') AS eligible,
    (eligible AND historically_current AND NOT is_archived
        AND type_name NOT IN ('B2B|Buffer-Paid', 'B2B|Buffer-Unpaid')) IS TRUE AS contracted,
    (contracted AND fleet_group = 'Active Fleet') IS TRUE AS customer_uptime_numerator,
    (contracted AND fleet_group IN ('Active Fleet', 'In Recovery', 'In Maintenance')) IS TRUE
        AS customer_uptime_denominator,
    (eligible AND (code IN (8, 9, 10, 12, 13, 15, 16, 17, 30, 32)
        OR vehicle_status_name = 'S24. Awaiting Pick-up')) IS TRUE AS true_uptime_numerator,
    (true_uptime_numerator OR eligible AND code IN (11, 14, 31)) IS TRUE AS true_uptime_denominator,
    (fleet_group = 'Boxed Bikes') IS TRUE AS is_new_vehicle,
    (fleet_group NOT IN ('Write Off Vehicles', 'Sold Vehicles')) IS TRUE AS is_current_fleet,
    (is_current_fleet AND historically_current AND serviced) IS TRUE AS is_live
FROM {{classified_rows}}
WHERE vehicle_name <> 'Z123456' AND NOT regexp_matches(lower(vehicle_name), 'test|shell')
