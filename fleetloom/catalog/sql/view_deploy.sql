SELECT dataset, view_name AS object_name, coalesce(o.table_type, 'VIEW') AS table_type,
    if(is_winner AND coalesce(o.table_type, 'VIEW') = 'VIEW', sql_text, o.view_query) AS view_query,
    CASE
        WHEN is_winner IS NULL THEN 'untouched'
        WHEN o.table_type IS NULL THEN 'created'
        WHEN o.table_type = 'VIEW' THEN 'updated'
        ELSE 'conflict'
    END AS outcome
FROM {{own_objects}} AS o
FULL JOIN {{wanted_views}} USING (dataset, view_name)
