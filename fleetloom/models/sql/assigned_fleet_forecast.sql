WITH observations AS (
    SELECT group_id, snapshot_date - DATE '2024-06-30' AS x,
        count(*) FILTER (historically_current) AS y
    FROM {{vehicle_days}}
    WHERE group_id IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT group_id, count(*) AS n,
        coalesce((n * sum(x * y) - sum(x) * sum(y)) / nullif(n * sum(x * x) - sum(x) * sum(x), 0), 0)
            AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM observations
    GROUP BY group_id
)
SELECT group_id, DATE '2024-06-30' + x::INT AS forecast_date, n AS observed_days,
    if(intercept + slope * x < 0.001, 0, intercept + slope * x) AS forecast_vehicles
FROM (SELECT *, unnest(generate_series(1, 28)) AS x FROM lines)
