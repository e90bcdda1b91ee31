WITH days AS (
    SELECT vehicle_id, snapshot_date,
        snapshot_date - lag(snapshot_date) OVER (PARTITION BY vehicle_id ORDER BY snapshot_date) AS gap
    FROM {{classified_rows}}
    WHERE fleet_group = 'In Maintenance'
    GROUP BY vehicle_id, snapshot_date
), episodes AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY vehicle_id ORDER BY snapshot_date) AS episode
    FROM days
)
SELECT vehicle_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS maintenance_days
FROM episodes
GROUP BY vehicle_id, episode
HAVING last_date - first_date >= 6
