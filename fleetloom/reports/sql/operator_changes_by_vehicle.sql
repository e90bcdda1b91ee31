WITH ordered AS (
    SELECT *,
        lag(contact_id) OVER (PARTITION BY vehicle_id ORDER BY created_at, assignment_id)
            AS previous_contact_id
    FROM {{history_intervals}}
    WHERE newest AND contact_id IS NOT NULL
)
SELECT assignment_id, vehicle_id, contact_id, previous_contact_id,
    count(*) FILTER (contact_id IS DISTINCT FROM previous_contact_id) OVER so_far AS operator_number,
    count(DISTINCT contact_id) OVER so_far AS distinct_operators
FROM ordered
WINDOW so_far AS (PARTITION BY vehicle_id ORDER BY created_at, assignment_id)
