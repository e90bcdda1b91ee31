SELECT loaded_at::DATE AS load_date, count(*) AS loaded_rows,
    count(*) FILTER (copy = 1 AND version = 1) AS new_rows,
    count(*) FILTER (copy = 1 AND version > 1) AS correcting_rows,
    count(*) FILTER (copy > 1) AS repeated_rows,
    count(DISTINCT snapshot_date) AS days_touched, min(snapshot_date) AS oldest_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, snapshot_date, loaded_at) AS copy,
        rank() OVER (PARTITION BY vehicle_id, snapshot_date ORDER BY loaded_at) AS version
    FROM vehicle_daily_snapshot
)
GROUP BY load_date
