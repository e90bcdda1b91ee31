-- The true counts that approx_heavy_customers picks from.
SELECT customer, count(*) AS row_count
FROM {{classified_rows}}
WHERE customer IS NOT NULL
GROUP BY customer
