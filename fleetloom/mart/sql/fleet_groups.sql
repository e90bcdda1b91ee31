SELECT vehicle_id, date_snapshot,
    fleet_group, fleet_group_finance
FROM {{located_rows}}
