-- The points that vehicle_usage_clusters groups.
SELECT vehicle_id, avg((named_group = 'Active Fleet')::INT) AS active_share,
    avg((named_group = 'Available Fleet')::INT) AS available_share,
    avg((named_group = 'In Maintenance')::INT) AS maintenance_share
FROM {{vehicle_days}}
GROUP BY vehicle_id
