WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_date) - row_number() OVER (
            PARTITION BY vehicle_id, vehicle_status_name, group_id, contact_id ORDER BY snapshot_date
        ) AS run
    FROM {{vehicle_days}}
)
SELECT vehicle_id, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY vehicle_id ORDER BY min(snapshot_date)) AS valid_to,
    vehicle_status_name, group_id, contact_id, count(*) AS observed_days
FROM runs
GROUP BY vehicle_id, vehicle_status_name, group_id, contact_id, run
