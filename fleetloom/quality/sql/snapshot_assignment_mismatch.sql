WITH held AS (
    SELECT vehicle_id, day AS snapshot_date, list(DISTINCT contact_id) AS contacts
    FROM {{elapsed_days}}
    WHERE newest AND contact_id IS NOT NULL
    GROUP BY ALL
)
SELECT vehicle_id, snapshot_date, if(historically_current, contact_id, NULL) AS snapshot_contact_id,
    coalesce(len(contacts), 0) AS history_contacts,
    CASE
        WHEN snapshot_contact_id IS NOT NULL AND history_contacts = 0 THEN 'missing_in_history'
        WHEN snapshot_contact_id IS NULL AND history_contacts > 0 THEN 'missing_in_snapshot'
        WHEN NOT list_contains(contacts, snapshot_contact_id) THEN 'other_contact'
    END AS problem
FROM {{vehicle_days}}
LEFT JOIN held USING (vehicle_id, snapshot_date)
WHERE problem IS NOT NULL
