WITH expected AS (
    SELECT vehicle_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM vehicle_daily_snapshot
    GROUP BY vehicle_id
), missing AS (
    SELECT *, snapshot_date NOT IN (SELECT snapshot_date FROM vehicle_daily_snapshot) AS outage,
        snapshot_date - row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_date)::INT AS run
    FROM expected ANTI JOIN vehicle_daily_snapshot USING (vehicle_id, snapshot_date)
)
SELECT vehicle_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS missing_days, count(*) FILTER (outage) AS outage_days
FROM missing
GROUP BY vehicle_id, run
