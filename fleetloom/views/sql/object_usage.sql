SELECT o.project, o.dataset, o.object_name, o.table_type, count(r.view_name) AS reader_views,
    count(DISTINCT [r.project, r.dataset]) FILTER (r.project IS NOT NULL) AS reader_datasets,
    count(*) FILTER (r.project <> o.project) AS foreign_readers
FROM deployed_objects AS o
LEFT JOIN (
    SELECT * FROM {{view_dependencies}}
    WHERE [project, dataset, view_name] <> [ref_project, ref_dataset, ref_name]
) AS r ON o.project = ref_project AND o.dataset = ref_dataset AND o.object_name = ref_name
GROUP BY ALL
