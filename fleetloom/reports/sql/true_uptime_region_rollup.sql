SELECT month_start,
    CASE grouping(mega_region, country_short, location)
        WHEN 0 THEN 'location' WHEN 1 THEN 'country' WHEN 3 THEN 'mega_region' ELSE 'all'
    END AS rollup_level,
    mega_region, country_short, location, count(*) AS due_rows,
    count(*) FILTER (true_uptime_numerator) AS up_rows, up_rows / due_rows AS uptime
FROM {{segmented_rows}}
WHERE true_uptime_denominator
GROUP BY month_start, ROLLUP (mega_region, country_short, location)
