SELECT vehicle_id, min(history_date) AS first_date, max(history_date) AS last_date, operator_count
FROM (
    SELECT vehicle_id, history_date, historical_operator_count AS operator_count,
        history_date - row_number() OVER (
            PARTITION BY vehicle_id, historical_operator_count ORDER BY history_date
        )::INT AS run
    FROM {{historic_vehicle_assignment}}
)
GROUP BY vehicle_id, operator_count, run
