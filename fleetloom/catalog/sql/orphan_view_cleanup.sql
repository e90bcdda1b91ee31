WITH files AS {{sql_folder_scan}}, views AS (SELECT * FROM {{own_objects}} WHERE table_type = 'VIEW')
SELECT *
FROM (
    SELECT dataset, view_name, 'no_view' AS outcome, count(*) AS file_count
    FROM files ANTI JOIN views USING (dataset, view_name)
    GROUP BY ALL
    UNION ALL
    SELECT dataset, view_name, 'deleted', 0 FROM views ANTI JOIN files USING (dataset, view_name)
)
WHERE dataset IN {{folders}} AND dataset IN {{own_datasets}}
