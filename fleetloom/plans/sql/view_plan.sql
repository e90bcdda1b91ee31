SELECT dataset, view_name,
    CASE
        WHEN table_type IS NULL THEN 'create'
        WHEN table_type <> 'VIEW' THEN 'conflict'
        WHEN is_winner THEN 'update'
        ELSE 'delete'
    END AS action,
    file_path, if(action = 'update', sql_text IS DISTINCT FROM view_query, NULL) AS text_changed
FROM {{wanted_views}}
FULL JOIN {{own_objects}} USING (dataset, view_name)
WHERE is_winner OR table_type = 'VIEW'
