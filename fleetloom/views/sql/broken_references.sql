SELECT r.* EXCLUDE (occurrences),
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM deployed_datasets WHERE project = ref_project AND dataset = ref_dataset
        ) THEN 'no_dataset'
        WHEN EXISTS (
            SELECT 1 FROM deployed_objects
            WHERE project = ref_project AND dataset = ref_dataset
                AND lower(object_name) = lower(ref_name)
        ) THEN 'case_differs'
        ELSE 'no_object'
    END AS reason
FROM {{view_dependencies}} AS r
ANTI JOIN deployed_objects AS o
    ON o.project = ref_project AND o.dataset = ref_dataset AND o.object_name = ref_name
