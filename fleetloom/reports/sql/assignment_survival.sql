WITH outcomes AS (
    SELECT year(starts) AS start_year,
        (is_current OR ended_at::DATE > DATE '2024-06-30') IS TRUE AS running,
        if(running, DATE '2024-06-30', ended_at::DATE) - starts AS length_days
    FROM {{history_intervals}}
    WHERE newest AND starts <= DATE '2024-06-30' AND (is_current OR ended_at::DATE >= starts)
), lengths AS (
    SELECT start_year, length_days,
        (
            SELECT count(*) FROM outcomes
            WHERE start_year = o.start_year AND length_days >= o.length_days
        ) AS at_risk,
        count(*) FILTER (NOT running) AS ended, count(*) FILTER (running) AS censored
    FROM outcomes AS o
    GROUP BY start_year, length_days
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY start_year ORDER BY length_days) AS survival
FROM lengths
