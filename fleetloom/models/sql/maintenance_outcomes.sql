-- The rows that maintenance_risk_model scores, with their true labels.
WITH days AS {{vehicle_days}}
SELECT vehicle_id, snapshot_date,
    EXISTS (
        SELECT 1 FROM days
        WHERE vehicle_id = d.vehicle_id AND fleet_group = 'In Maintenance'
            AND snapshot_date - d.snapshot_date BETWEEN 1 AND 14
    ) AS needs_maintenance
FROM days AS d
WHERE fleet_group = 'Active Fleet' AND snapshot_date BETWEEN DATE '2024-05-15' AND DATE '2024-06-16'
