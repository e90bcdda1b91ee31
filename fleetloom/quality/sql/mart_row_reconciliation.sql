WITH source AS (
    SELECT snapshot_date, count(*) AS source_rows,
        count(*) FILTER (vehicle_name IS NULL) AS null_name_rows,
        count(*) FILTER (vehicle_name = 'Z123456') AS placeholder_rows,
        count(*) FILTER (regexp_matches(lower(vehicle_name), 'test|shell')) AS test_rows
    FROM vehicle_daily_snapshot
    GROUP BY snapshot_date
)
SELECT source.*, coalesce(located - kept, 0) AS added_by_locations,
    coalesce(segmented - located, 0) AS added_by_customers, coalesce(segmented, 0) AS mart_rows
FROM source
NATURAL LEFT JOIN (SELECT snapshot_date, count(*) AS kept FROM {{real_rows}} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT snapshot_date, count(*) AS located FROM {{located_rows}} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT snapshot_date, count(*) AS segmented FROM {{segmented_rows}} GROUP BY ALL)
