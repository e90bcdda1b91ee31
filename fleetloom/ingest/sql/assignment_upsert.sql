SELECT * EXCLUDE (starts, ends, newest),
    CASE
        WHEN is_current THEN 'open'
        WHEN ended_at IS NULL THEN 'no_end'
        WHEN ended_at < created_at THEN 'reversed'
        ELSE 'closed'
    END AS assignment_state
FROM {{history_intervals}}
WHERE newest
