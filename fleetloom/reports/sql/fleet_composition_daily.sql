SELECT date_snapshot, country_short, vehicle_sku, fleet_group,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT vehicle_id) FILTER (is_live) AS live_vehicles,
    count(DISTINCT vehicle_id) FILTER (is_archived) AS archived_vehicles,
    count(DISTINCT vehicle_id) FILTER (is_in_investigation) AS investigated_vehicles
FROM {{segmented_rows}}
GROUP BY ALL
