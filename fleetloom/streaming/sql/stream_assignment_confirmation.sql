SELECT h.assignment_id, h.vehicle_id, h.created_at::DATE AS start_date,
    min(snapshot_date) AS confirmed_date, count(DISTINCT snapshot_date) AS confirming_days
FROM vehicle_assignment_history AS h
LEFT JOIN vehicle_daily_snapshot AS s
    ON s.vehicle_assignment_id = h.assignment_id AND s.vehicle_id = h.vehicle_id
    AND s.snapshot_date BETWEEN h.created_at::DATE AND h.created_at::DATE + 3
GROUP BY ALL
