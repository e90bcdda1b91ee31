WITH cells AS (
    SELECT nullif(COLUMNS(*), '') FROM b2b_customers
), judged AS (
    SELECT lower(customer) AS customer_key, country, min(segment) AS segment, count(*) AS sheet_rows,
        CASE
            WHEN customer_key IS NULL OR country IS NULL THEN 'no_key'
            WHEN count(DISTINCT segment) > 1 THEN 'conflict'
            WHEN count(segment) = 0 THEN 'no_segment'
            ELSE 'accepted'
        END AS verdict
    FROM cells
    WHERE coalesce(customer, country, segment) IS NOT NULL
    GROUP BY customer_key, country
)
SELECT * REPLACE (if(verdict = 'accepted', segment, NULL) AS segment) FROM judged
