WITH days AS {{vehicle_days}}, closes AS (
    SELECT max(snapshot_date) AS closing_date,
        lead(max(snapshot_date)) OVER (ORDER BY month_start) AS next_close
    FROM days
    GROUP BY month_start
), held AS (
    SELECT closing_date, next_close, lower(company) AS customer_key, vehicle_id
    FROM days JOIN closes ON snapshot_date = closing_date
    WHERE historically_current AND b2x = 'B2B' AND company IS NOT NULL
)
SELECT closing_date, customer_key, count(was_held) AS opening,
    count(*) FILTER (was_held IS NULL) AS gained, count(*) FILTER (is_held IS NULL) AS lost,
    count(is_held) AS closing
FROM (SELECT closing_date, customer_key, vehicle_id, true AS is_held FROM held)
NATURAL FULL JOIN (
    SELECT next_close AS closing_date, customer_key, vehicle_id, true AS was_held
    FROM held
    WHERE next_close IS NOT NULL
)
GROUP BY ALL
