SELECT contact_id, max(fleet) AS peak_vehicles, first(day ORDER BY fleet DESC, day) AS peak_date,
    sum(fleet)::BIGINT AS vehicle_days, max(if(day = DATE '2024-06-30', fleet, 0)) AS vehicles_now
FROM (
    SELECT contact_id, day, count(DISTINCT vehicle_id) AS fleet
    FROM {{elapsed_days}}
    WHERE newest AND contact_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY contact_id
