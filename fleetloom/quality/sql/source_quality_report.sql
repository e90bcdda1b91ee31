WITH checks AS (
    SELECT 'vehicle_daily_snapshot' AS source_table, MAP {
        'no_name': vehicle_name IS NULL,
        'no_group': group_id IS NULL,
        'current_without_contact': historically_current AND contact_full_name IS NULL,
        'future_assembly': assembly_date > DATE '2024-06-30',
        'superseded': loaded_at < max(loaded_at) OVER (PARTITION BY vehicle_id, snapshot_date),
        'repeated': count(*) OVER (PARTITION BY s) > 1
    } AS failed
    FROM vehicle_daily_snapshot AS s
    UNION ALL
    SELECT 'vehicle_assignment_history', MAP {
        'no_contact': contact_id IS NULL,
        'no_end': ended_at IS NULL AND is_current IS NOT TRUE,
        'reversed': ended_at < created_at,
        'current_but_ended': is_current AND ended_at IS NOT NULL,
        'superseded': updated_at < max(updated_at) OVER (PARTITION BY assignment_id),
        'repeated': count(*) OVER (PARTITION BY h) > 1
    }
    FROM vehicle_assignment_history AS h
), outcomes AS (
    SELECT source_table, unnest(map_keys(failed)) AS rule_name, unnest(map_values(failed)) AS fails
    FROM checks
    UNION ALL
    SELECT source_table, 'any', list_bool_or(map_values(failed)) FROM checks
)
SELECT source_table, rule_name, count(*) FILTER (fails) AS failed_rows, count(*) AS total_rows
FROM outcomes
GROUP BY ALL
