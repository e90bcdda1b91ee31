WITH doomed AS (
    SELECT ['mart-prod', dataset, view_name]
    FROM {{own_objects}}
    WHERE dataset NOT IN {{folders}} OR table_type = 'VIEW'
        AND [dataset, view_name] NOT IN (SELECT [dataset, view_name] FROM {{wanted_views}})
)
SELECT project, dataset, view_name, min(hops) AS hops, count(*) AS doomed_objects
FROM {{view_lineage_closure}}
WHERE [ref_project, ref_dataset, ref_name] IN (FROM doomed)
    AND [project, dataset, view_name] NOT IN (FROM doomed)
GROUP BY ALL
