-- One row per history row and day covered, up to the reporting day.
SELECT assignment_id, vehicle_id, contact_id, newest,
    unnest(generate_series(starts, least(ends, DATE '2024-06-30'), INTERVAL 1 DAY))::DATE AS day
FROM {{history_intervals}}
WHERE ends IS NOT NULL
