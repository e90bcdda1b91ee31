WITH life AS (
    SELECT vehicle_id,
        unnest(generate_series(min(starts), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM {{history_intervals}}
    WHERE newest
    GROUP BY vehicle_id
), idle AS (
    SELECT vehicle_id, day - row_number() OVER (PARTITION BY vehicle_id ORDER BY day)::INT AS run
    FROM life ANTI JOIN (SELECT * FROM {{elapsed_days}} WHERE newest) USING (vehicle_id, day)
)
SELECT vehicle_id, life_days, (life_days - coalesce(sum(length), 0))::BIGINT AS assigned_days,
    assigned_days / life_days AS utilisation, count(length) AS idle_spells,
    coalesce(max(length), 0) AS longest_idle_days
FROM (SELECT vehicle_id, count(*) AS life_days FROM life GROUP BY ALL)
LEFT JOIN (SELECT vehicle_id, run, count(*) AS length FROM idle GROUP BY ALL) USING (vehicle_id)
GROUP BY vehicle_id, life_days
