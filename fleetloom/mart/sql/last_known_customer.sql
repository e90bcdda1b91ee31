SELECT vehicle_id, date_snapshot, loaded_at, zid,
    coalesce(known.b2x, 'Unassigned') AS b2x_previous, known.customer AS customer_previous
FROM (
    SELECT *,
        last_value(if(b2x <> 'Unassigned', {'b2x': b2x, 'customer': customer}, NULL) IGNORE NULLS)
            OVER (PARTITION BY zid ORDER BY snapshot_date, loaded_at, vehicle_id) AS known
    FROM {{real_rows}}
)
