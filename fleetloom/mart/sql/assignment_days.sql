SELECT assignment_id, vehicle_id, contact_id, my_date AS history_date,
    CASE
        WHEN contact_id IS NULL THEN NULL
        WHEN row_number() OVER (PARTITION BY contact_id ORDER BY my_date, vehicle_id, assignment_id) > 1
            THEN false
        WHEN contact_id > min(contact_id) OVER () THEN true
    END AS is_debut
FROM {{history_intervals}}
JOIN calendar_days ON my_date >= starts AND my_date <= ends
