WITH snapshot AS {{classified_rows}}, unknown_values AS (
    SELECT 'status' AS kind, vehicle_status_name AS unmapped_value, vehicle_id, snapshot_date
    FROM snapshot WHERE code IS NULL
    UNION ALL
    SELECT 'group', group_id::VARCHAR, vehicle_id, snapshot_date
    FROM snapshot ANTI JOIN locations USING (group_id)
    UNION ALL
    SELECT 'company', lower(company), vehicle_id, snapshot_date
    FROM snapshot ANTI JOIN b2b_customers AS c ON lower(c.customer) = lower(company)
    WHERE b2x = 'B2B'
)
SELECT kind, unmapped_value, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM unknown_values
WHERE unmapped_value IS NOT NULL
GROUP BY ALL
