WITH paths AS (
    SELECT group_id, string_split(group_ancestry, '/') AS parts,
        generate_subscripts(parts, 1) AS depth
    FROM locations
    WHERE group_ancestry <> ''
), nodes AS (
    SELECT DISTINCT group_id, array_to_string(parts[:depth], '/') AS path, depth AS level FROM paths
)
SELECT month_start, coalesce(path, 'Unknown') AS node_path, coalesce(level, 1) AS depth,
    count(DISTINCT vehicle_id) AS vehicles, count(*) AS vehicle_days
FROM {{vehicle_days}}
LEFT JOIN nodes USING (group_id)
GROUP BY ALL
