SELECT month_start, named_group AS fleet_group, len(ages) AS row_count,
    ages[(len(ages) * 50 + 99) // 100] AS p50_days,
    ages[(len(ages) * 90 + 99) // 100] AS p90_days,
    ages[(len(ages) * 99 + 99) // 100] AS p99_days
FROM (
    SELECT month_start, coalesce(fleet_group, 'Unmapped') AS named_group,
        list_sort(list(snapshot_date - assembly_date)) AS ages
    FROM {{classified_rows}}
    WHERE assembly_date <= snapshot_date
    GROUP BY ALL
)
