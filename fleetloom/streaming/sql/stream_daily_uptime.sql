SELECT snapshot_date, group_id, count(*) FILTER (NOT late) AS timely_rows,
    count(*) FILTER (late) AS late_rows,
    count(*) FILTER (NOT late AND true_uptime_denominator) AS due_rows,
    count(*) FILTER (NOT late AND true_uptime_numerator) AS up_rows,
    up_rows / nullif(due_rows, 0) AS uptime
FROM (SELECT DISTINCT *, loaded_at::DATE - snapshot_date > 3 AS late FROM {{real_rows}})
GROUP BY snapshot_date, group_id
