WITH crowded AS (
    SELECT vehicle_id, day, count(*) AS covering, count(DISTINCT assignment_id) AS assignments,
        day - row_number() OVER (PARTITION BY vehicle_id ORDER BY day)::INT AS run
    FROM {{elapsed_days}}
    GROUP BY vehicle_id, day
    HAVING count(*) > 1
)
SELECT vehicle_id, min(day) AS first_date, max(day) AS last_date, count(*) AS days,
    max(covering) AS peak_rows, max(assignments) AS peak_assignments
FROM crowded
GROUP BY vehicle_id, run
