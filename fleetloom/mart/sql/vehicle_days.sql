-- The last-loaded row of each vehicle and day.
SELECT *, coalesce(fleet_group, 'Unmapped') AS named_group,
    coalesce((SELECT min(country_short) FROM locations WHERE group_id = r.group_id), 'Unknown')
        AS country_short
FROM {{classified_rows}} AS r
QUALIFY row_number() OVER (PARTITION BY vehicle_id, snapshot_date ORDER BY loaded_at DESC) = 1
