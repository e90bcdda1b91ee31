SELECT zid, max(snapshot_date) OVER (PARTITION BY zid) AS last_date,
    if(b2x <> 'Unassigned', snapshot_date, NULL) AS contact_date,
    b2x AS b2x_previous, customer AS customer_previous
FROM {{real_rows}}
QUALIFY row_number() OVER (
    PARTITION BY zid ORDER BY b2x = 'Unassigned', snapshot_date DESC, loaded_at DESC, vehicle_id DESC
) = 1
