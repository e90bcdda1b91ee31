SELECT date_snapshot, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) FILTER (b2x_previous = 'B2B') AS previous_b2b_rows,
    count(*) FILTER (is_live) AS live_rows,
    sum(historical_operator_count)::BIGINT AS operator_count_sum
FROM {{vehicle_mart}}
GROUP BY date_snapshot
