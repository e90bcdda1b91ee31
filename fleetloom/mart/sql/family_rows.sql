-- The real snapshot rows with their operator count and what depends on it.
SELECT r.*, coalesce(h.historical_operator_count, 0) AS operators,
    regexp_matches(type_name, '3-buy|2-own') AS owned,
    type_name = 'B2B|Buy'
        OR owned AND contact_full_name IN ('[B2B] | US | Pommerick', '[B2B] | UK | Nuvelkin') AS sale,
    vehicle_assignment_created_at::DATE + INTERVAL 12 MONTH < DATE '2024-06-30' AS expired,
    CASE
        WHEN product IN ('Rent', 'RTO', 'Buffer') THEN 'Rental'
        WHEN type_name = 'B2B|Buffer-Unpaid' THEN 'Unpaid Buffer'
        WHEN type_name = 'Default' THEN 'Not Allocated'
        WHEN contains(contact_full_name, '[B2B]') AND regexp_matches(type_name, '1-rent|2-rto|Buffer')
            THEN 'Rental'
        WHEN contains(product, 'Maintenance') OR owned AND contact_full_name IN (
            '[B2B] | US | Brindlevo', '[B2B] | UK | Brindlevo', '[B2B] | AU | Tessomar',
            '[B2B] | UK | Quillora', '[B2B] | US | Havrenta') THEN 'Maintenance Contracts'
        WHEN sale AND expired THEN 'Expired Outright Sale'
        WHEN sale AND NOT expired AND contact_full_name <> '[B2B] | UK | BrindlevoNoMaintenance'
            THEN if(operators > 1, 'Used Outright Sale', 'New Outright Sale')
        ELSE 'B2C'
    END AS product_family,
    CASE
        WHEN historically_current IS NOT TRUE THEN false
        WHEN b2x = 'B2B' THEN (
            product_family NOT IN ('B2C', 'Not Allocated', 'Unpaid Buffer', 'Expired Outright Sale')
            AND fleet_group NOT LIKE '%Write Off%'
        ) IS TRUE
    END AS is_vehicles_moved_b2b
FROM {{real_rows}} AS r
LEFT JOIN {{historic_vehicle_assignment}} AS h
    ON h.vehicle_id = r.vehicle_id AND h.history_date = r.snapshot_date
