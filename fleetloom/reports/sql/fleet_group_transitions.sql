WITH days AS {{vehicle_days}}
SELECT a.named_group AS from_group, b.named_group AS to_group, count(*) AS transitions,
    count(DISTINCT a.vehicle_id) AS vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY a.named_group) AS probability
FROM days AS a
JOIN days AS b ON b.vehicle_id = a.vehicle_id AND b.snapshot_date = a.snapshot_date + 1
GROUP BY a.named_group, b.named_group
