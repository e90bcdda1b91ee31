SELECT vehicle_id, history_date,
    (1 + sum(debuts) OVER (PARTITION BY vehicle_id ORDER BY history_date))::BIGINT
        AS historical_operator_count,
    1::BIGINT AS date_count
FROM {{life_days}}
QUALIFY covering_rows < 2
