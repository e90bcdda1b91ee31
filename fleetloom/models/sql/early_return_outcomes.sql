-- The rows that early_return_model scores, with their true labels.
SELECT assignment_id, is_current IS NOT TRUE AND ended_at::DATE - starts <= 30 AS returned_early
FROM {{history_intervals}}
WHERE newest AND (is_current OR ended_at >= created_at)
    AND starts BETWEEN DATE '2024-01-01' AND DATE '2024-05-31'
