SELECT month_start, product_family AS family_before, family_after, count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicles
FROM {{family_rows}}
NATURAL JOIN (
    SELECT DISTINCT vehicle_id, snapshot_date, loaded_at, product_family AS family_after
    FROM {{family_rows as of 2024-12-31}}
)
GROUP BY ALL
