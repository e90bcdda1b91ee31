-- The true counts that approx_active_contacts estimates.
SELECT country_short, month_start, count(DISTINCT contact_id) AS contacts,
    count(DISTINCT vehicle_id) AS vehicles
FROM (
    SELECT *,
        coalesce((SELECT min(country_short) FROM locations WHERE group_id = r.group_id), 'Unknown')
            AS country_short
    FROM {{classified_rows}} AS r
    WHERE historically_current AND contact_id IS NOT NULL
)
GROUP BY CUBE (country_short, month_start)
