WITH folders AS {{folders}}, datasets AS {{own_datasets}}, plan AS {{view_plan}}, needs AS (
    SELECT DISTINCT dataset, view_name, ref_project AS target_project, ref_dataset AS target_dataset,
        [ref_project, ref_dataset] IN (SELECT [project, dataset] FROM deployed_datasets)
            OR ref_project = 'mart-prod' AND ref_dataset IN (FROM folders) AS reachable
    FROM {{file_references}}
    JOIN plan USING (dataset, view_name)
    WHERE action <> 'conflict'
)
SELECT 'create_dataset' AS action, dataset FROM (FROM folders EXCEPT FROM datasets)
UNION ALL
SELECT 'drop_dataset', dataset FROM (FROM datasets EXCEPT FROM folders)
UNION ALL BY NAME
SELECT MAP {
    'create': 'create_view', 'update': 'update_view', 'conflict': 'conflict', 'delete': 'drop_view'
}[action] AS action, dataset, view_name
FROM plan
WHERE dataset IN (FROM folders)
UNION ALL BY NAME
SELECT if(reachable, 'grant', 'grant_failed') AS action, * EXCLUDE (reachable)
FROM needs AS n
WHERE NOT reachable OR NOT EXISTS (
    SELECT 1 FROM access_entries
    WHERE project = target_project AND dataset = target_dataset AND view_ref.project = 'mart-prod'
        AND view_ref.dataset = n.dataset AND view_ref.view_name = n.view_name
)
