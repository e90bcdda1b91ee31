WITH folders AS {{folders}}, datasets AS {{own_datasets}}, files AS {{sql_folder_scan}},
objects AS {{own_objects}}, views AS (SELECT * FROM objects WHERE table_type = 'VIEW')
SELECT dataset,
    CASE
        WHEN dataset NOT IN (FROM datasets) THEN 'create'
        WHEN dataset IN (FROM folders) THEN 'keep'
        ELSE 'delete'
    END AS action,
    (SELECT count(*) FROM files WHERE dataset = d.dataset) AS file_count,
    (SELECT count(*) FROM views WHERE dataset = d.dataset) AS view_count,
    (SELECT count(*) FROM objects WHERE dataset = d.dataset AND table_type <> 'VIEW') AS other_count,
    (SELECT count(*) FROM files ANTI JOIN views USING (dataset, view_name) WHERE dataset = d.dataset)
        AS files_without_view,
    (SELECT count(*) FROM views ANTI JOIN files USING (dataset, view_name) WHERE dataset = d.dataset)
        AS views_without_file
FROM (FROM folders UNION FROM datasets) AS d
