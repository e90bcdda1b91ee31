-- The located rows, each paired with every matching row of the customer sheet.
SELECT r.*,
    CASE WHEN b2x = 'B2B' THEN c.segment WHEN b2x = 'B2C' AND historically_current THEN 'B2C' END
        AS b2x_segment
FROM {{located_rows}} AS r
LEFT JOIN b2b_customers AS c ON lower(c.customer) = lower(r.company) AND c.country = r.sheet_country
