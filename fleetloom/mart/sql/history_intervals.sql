-- Every history row with the days that it spans, and whether it is its assignment's one newest row.
SELECT *, created_at::DATE AS starts,
    if(is_current, DATE '2024-06-30', ended_at::DATE - 1) AS ends,
    row_number() OVER (PARTITION BY assignment_id ORDER BY updated_at DESC) = 1 AS newest
FROM vehicle_assignment_history
