SELECT date_trunc('month', date_snapshot)::DATE AS month_start, country_short, product_family,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT (vehicle_id, date_snapshot)) AS vehicle_days,
    count(DISTINCT vehicle_id) FILTER (date_snapshot = first_moved) AS first_time_vehicles
FROM (
    SELECT *, min(date_snapshot) OVER (PARTITION BY vehicle_id) AS first_moved
    FROM {{vehicle_mart}}
    WHERE is_vehicles_moved_b2b
)
GROUP BY ALL
