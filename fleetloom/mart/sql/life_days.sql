-- Each day of each vehicle's life, with what the history rows covering it say.
SELECT vehicle_id, history_date, count(assignment_id) AS covering_rows,
    min(contact_id) AS contact_id, count(*) FILTER (is_debut) AS debuts
FROM (
    SELECT vehicle_id,
        unnest(generate_series(min(created_at)::DATE, DATE '2024-06-30', INTERVAL 1 DAY))::DATE
            AS history_date
    FROM vehicle_assignment_history
    GROUP BY vehicle_id
)
LEFT JOIN {{assignment_days}} USING (vehicle_id, history_date)
GROUP BY vehicle_id, history_date
