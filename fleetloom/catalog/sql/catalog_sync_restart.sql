WITH datasets AS (
    SELECT project, dataset FROM deployed_datasets WHERE project <> 'mart-prod'
    UNION ALL
    SELECT 'mart-prod', dataset FROM {{folders}}
), objects AS (
    SELECT project, dataset, table_type, view_query FROM deployed_objects WHERE project <> 'mart-prod'
    UNION ALL
    SELECT 'mart-prod', dataset, table_type, view_query
    FROM {{view_deploy}}
    WHERE outcome <> 'untouched' OR table_type <> 'VIEW'
), readers AS (
    SELECT project, dataset, view_ref FROM access_entries WHERE view_ref IS NOT NULL
    UNION
    SELECT target_project, target_dataset,
        {'project': 'mart-prod', 'dataset': dataset, 'view_name': view_name}
    FROM {{catalog_sync}}
    WHERE action = 'grant'
)
SELECT project, dataset, count(*) FILTER (table_type = 'VIEW') AS view_count,
    count(*) FILTER (table_type <> 'VIEW') AS other_count,
    coalesce(sum(length(view_query)) FILTER (table_type = 'VIEW'), 0)::BIGINT AS sql_chars,
    (SELECT count(*) FROM readers WHERE project = d.project AND dataset = d.dataset)
        AS authorised_views
FROM datasets AS d
LEFT JOIN objects USING (project, dataset)
GROUP BY project, dataset
