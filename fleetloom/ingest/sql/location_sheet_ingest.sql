WITH cells AS (
    SELECT group_id, nullif(COLUMNS('^(group_ancestry|site|city|state|supply_region)'), ''),
        is_launched, nullif(COLUMNS('^(country|region|mega_region|maintenance_type|timezone)'), '')
    FROM locations
), distinct_rows AS (
    SELECT *, count(*) AS copies FROM cells WHERE concat(*COLUMNS(*)) <> '' GROUP BY ALL
)
SELECT *,
    CASE
        WHEN group_id IS NULL THEN 'no_group_id'
        WHEN count(*) OVER (PARTITION BY group_id) > 1 THEN 'conflict'
        WHEN country_short IS NULL THEN 'no_country'
        ELSE 'accepted'
    END AS verdict
FROM distinct_rows
