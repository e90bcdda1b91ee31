WITH closing_rows AS (
    SELECT date_snapshot AS closing_date, country_short, vehicle_id, fleet_group_finance AS booked
    FROM {{segmented_rows}}
    QUALIFY date_snapshot = max(date_snapshot) OVER (PARTITION BY month_start)
), counts AS (
    SELECT closing_date, country_short,
        count(DISTINCT vehicle_id) FILTER (booked = 'Stock (Inventory)') AS stock_vehicles,
        count(DISTINCT vehicle_id) FILTER (booked = 'Leased Asset') AS leased_vehicles,
        count(DISTINCT vehicle_id) FILTER (booked = 'Bikes in Investigation') AS investigated_vehicles,
        count(DISTINCT vehicle_id) FILTER (booked IS NULL) AS unclassified_vehicles
    FROM closing_rows
    GROUP BY ALL
)
SELECT *,
    leased_vehicles - lag(leased_vehicles) OVER (PARTITION BY country_short ORDER BY closing_date)
        AS leased_change
FROM counts
