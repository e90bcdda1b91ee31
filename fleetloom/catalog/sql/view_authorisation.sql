SELECT DISTINCT dataset, view_name, ref_project AS target_project, ref_dataset AS target_dataset,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM deployed_datasets WHERE project = ref_project AND dataset = ref_dataset
        ) THEN 'no_dataset'
        WHEN EXISTS (
            SELECT 1 FROM access_entries
            WHERE project = ref_project AND dataset = ref_dataset AND view_ref.project = r.project
                AND view_ref.dataset = r.dataset AND view_ref.view_name = r.view_name
        ) THEN 'present'
        ELSE 'added'
    END AS outcome
FROM {{view_dependencies}} AS r
WHERE project = 'mart-prod'
