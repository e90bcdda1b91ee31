SELECT vehicle_id, write_off_date, write_off_type, b2x_previous, customer_previous,
    if(assembly_date <= write_off_date, write_off_date - assembly_date, NULL) AS age_at_write_off_days
FROM {{real_rows}}
NATURAL JOIN (SELECT DISTINCT * FROM {{last_known_customer}})
WHERE write_off_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_date, loaded_at) = 1
