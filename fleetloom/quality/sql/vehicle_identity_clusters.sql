WITH RECURSIVE numbers AS (
    SELECT DISTINCT vehicle_id, unnest([1, 2, 3]) AS kind,
        unnest([vin, supplier_serial_number, iot_serial_number]) AS number
    FROM vehicle_daily_snapshot
), links AS (
    SELECT DISTINCT a.vehicle_id AS near, b.vehicle_id AS far
    FROM numbers AS a JOIN numbers AS b USING (kind, number)
    WHERE number <> ''
), reached AS (
    SELECT DISTINCT vehicle_id, vehicle_id AS near FROM vehicle_daily_snapshot
    UNION
    SELECT vehicle_id, far FROM reached JOIN links USING (near)
)
SELECT vehicle_id, min(near) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY vehicle_id
