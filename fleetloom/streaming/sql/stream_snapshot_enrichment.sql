WITH vehicle_daily_snapshot AS (SELECT DISTINCT * FROM vehicle_daily_snapshot)
SELECT vehicle_id, snapshot_date, loaded_at, country_short, location, b2x, customer, fleet_group,
    fleet_group_finance
FROM {{located_rows}}
