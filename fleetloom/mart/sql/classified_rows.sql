-- Every snapshot row with what follows from that row alone.
SELECT s.*, code, fleet_group, snapshot_date AS date_snapshot,
    date_trunc('month', snapshot_date)::DATE AS month_start,
    string_split(contact_full_name, ' | ')[3] AS company,
    CASE starts_with(contact_full_name, '[B2B]')
        WHEN true THEN 'B2B' WHEN false THEN 'B2C' ELSE 'Unassigned'
    END AS b2x,
    if(b2x = 'B2B', company, contact_full_name) AS customer
FROM vehicle_daily_snapshot AS s
LEFT JOIN {{status_codes}} USING (vehicle_status_name)
