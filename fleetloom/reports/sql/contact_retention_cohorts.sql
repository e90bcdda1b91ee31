WITH active AS (
    SELECT DISTINCT contact_id,
        date_trunc('month', min(day) OVER (PARTITION BY contact_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, day) AS months_since
    FROM {{elapsed_days}}
    WHERE newest AND contact_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT contact_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-06-30'))) AS months_since
    FROM active
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(contact_id) AS active_contacts,
    active_contacts / cohort_size AS retention
FROM cohorts
LEFT JOIN active USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
