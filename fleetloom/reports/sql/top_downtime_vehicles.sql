SELECT month_start, country_short,
    row_number() OVER (PARTITION BY month_start, country_short ORDER BY count(*) DESC, vehicle_id)
        AS place,
    vehicle_id, count(*) AS down_days
FROM {{vehicle_days}}
WHERE fleet_group = 'In Maintenance'
GROUP BY month_start, country_short, vehicle_id
QUALIFY place <= 10
