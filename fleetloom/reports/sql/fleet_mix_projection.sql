WITH RECURSIVE today AS (
    SELECT named_group AS fleet_group, count(*) FILTER (is_latest) AS vehicles
    FROM (
        SELECT *, snapshot_date = max(snapshot_date) OVER (PARTITION BY vehicle_id) AS is_latest
        FROM {{vehicle_days}}
    )
    GROUP BY named_group
), observed AS {{fleet_group_transitions}}, chances AS (
    SELECT from_group, to_group, probability FROM observed
    UNION ALL
    SELECT fleet_group, fleet_group, (fleet_group NOT IN (SELECT from_group FROM observed))::INT
    FROM today
), mix AS (
    SELECT 0::BIGINT AS days_ahead, fleet_group, vehicles::DOUBLE AS expected_vehicles FROM today
    UNION ALL
    SELECT days_ahead + 1, to_group, sum(expected_vehicles * probability)
    FROM mix JOIN chances ON from_group = fleet_group
    WHERE days_ahead < 30
    GROUP BY days_ahead, to_group
)
SELECT * FROM mix
