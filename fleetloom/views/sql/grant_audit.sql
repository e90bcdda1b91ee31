WITH grants AS (
    SELECT project, dataset, view_ref.project AS view_project, view_ref.dataset AS view_dataset,
        view_ref.view_name AS view_name, count(*) AS copies
    FROM access_entries
    WHERE view_ref IS NOT NULL
    GROUP BY ALL
), refs AS {{view_dependencies}}
SELECT *,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM deployed_objects
            WHERE table_type = 'VIEW' AND project = view_project AND dataset = view_dataset
                AND object_name = g.view_name
        ) THEN 'view_gone'
        WHEN EXISTS (
            SELECT 1 FROM refs
            WHERE project = view_project AND dataset = view_dataset AND view_name = g.view_name
                AND ref_project = g.project AND ref_dataset = g.dataset
        ) THEN 'needed'
        ELSE 'not_referenced'
    END AS grant_state
FROM grants AS g
