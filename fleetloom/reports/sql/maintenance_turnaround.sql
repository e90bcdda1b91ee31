WITH days AS (
    SELECT *, (fleet_group = 'In Maintenance') IS TRUE AS down FROM {{vehicle_days}}
), spells AS (
    SELECT group_id,
        min(if(down, NULL, snapshot_date)) OVER (PARTITION BY vehicle_id ORDER BY snapshot_date DESC)
            - snapshot_date AS length
    FROM days
    QUALIFY down AND lag(down) OVER (PARTITION BY vehicle_id ORDER BY snapshot_date) IS NOT TRUE
)
SELECT group_id, count(length) AS closed_spells, count(*) - count(length) AS open_spells,
    avg(length) AS mean_days,
    list(length ORDER BY length NULLS LAST)[(count(length) * 50 + 99) // 100] AS median_days,
    list(length ORDER BY length NULLS LAST)[(count(length) * 90 + 99) // 100] AS p90_days
FROM spells
GROUP BY group_id
