SELECT zid, vehicle_id, count(*) AS row_count, count(DISTINCT lender) AS lending_vehicles,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (
    SELECT *,
        last_value(if(contact_full_name IS NULL, NULL, vehicle_id) IGNORE NULLS)
            OVER (PARTITION BY zid ORDER BY snapshot_date, loaded_at, vehicle_id) AS lender
    FROM {{real_rows}}
)
WHERE lender <> vehicle_id
GROUP BY zid, vehicle_id
