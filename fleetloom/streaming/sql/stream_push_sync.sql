WITH deciding AS (
    SELECT * FROM sql_file_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY pushed_at DESC, change_id DESC) = 1
), sql_files AS (
    SELECT file_path, file_text FROM sql_files ANTI JOIN deciding USING (file_path)
    UNION ALL
    SELECT file_path, coalesce(file_text, '') FROM deciding WHERE change_type <> 'delete'
)
SELECT dataset, view_name, file_path, sql_text, change_id
FROM {{wanted_views}}
LEFT JOIN deciding USING (file_path)
