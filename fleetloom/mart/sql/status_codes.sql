-- Every known vehicle status with its number and fleet group.
SELECT vehicle_status_name, code,
    CASE
        WHEN code = 1 THEN 'Incoming Fleet'
        WHEN code IN (0, 2, 3, 4) THEN 'Boxed Bikes'
        WHEN code IN (9, 13, 15, 17, 32) THEN 'Available Fleet'
        WHEN code IN (10, 12, 30) THEN 'Active Fleet'
        WHEN code IN (5, 6, 8, 11, 22, 23, 24, 31, 33, 39) THEN 'In Maintenance'
        WHEN code = 14 THEN 'In Recovery'
        WHEN code = 16 THEN 'Sales Allocation'
        WHEN code = 18 THEN 'Sold Vehicles'
        WHEN code IN (34, 40) THEN 'Pending Write Off'
        WHEN code IN (7, 19, 20, 21) THEN 'Write Off Vehicles'
    END AS fleet_group
FROM (
    SELECT vehicle_status_name, regexp_extract(vehicle_status_name, '[0-9]+')::INT AS code
    FROM unnest([
        'S0. Staging', 'S1. In Transit', 'S2. On Inventory', 'S3. Assembled',
        'S4. Quality Assured', 'S5. Assembly Maintenance', 'S6. Freight Issue', 'S7. DOA',
        'S8. In Transfer', 'S9. Fleet Available', 'S10. Active', 'S11. Maintenance',
        'S12. Internal Use', 'S13. Reserved', 'S14. In Recovery', 'S15. Sales (New)',
        'S16. Sales (Used)', 'S17. For Delivery', 'S18. Asset Sold', 'S19. RMA',
        'S19. Warranty Inquiry', 'S20. Part Redistribution', 'S21. Decommissioned',
        'S22. Maintenance Customer', 'S23. External Maintenance', 'S24. Awaiting Pickup',
        'S24. Awaiting Pick-up', 'S30. Works Well - B2B', 'S31. Needs Maintenance - B2B',
        'S32. Fleet Available - B2B', 'S33. Long Term Maintenance', 'S34. Awaiting Decommission',
        'S39. Asset Quarantine', 'S40. Overdue Investigation'
    ]) AS known (vehicle_status_name)
)
