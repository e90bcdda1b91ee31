SELECT dataset AS subject, 'folder_name' AS rule_name
FROM {{folders}} WHERE NOT regexp_full_match(dataset, '[a-z_]*')
UNION ALL
SELECT file_path, 'root_file' FROM sql_files WHERE file_path LIKE '%.sql' AND file_path NOT LIKE '%/%'
UNION ALL
SELECT file_path, 'wrong_case_suffix'
FROM sql_files WHERE lower(file_path) LIKE '%.sql' AND file_path NOT LIKE '%.sql'
UNION ALL
SELECT file_path, 'shadowed' FROM {{sql_folder_scan}} WHERE NOT is_winner
UNION ALL
SELECT file_path, 'blank' FROM {{sql_folder_scan}} WHERE regexp_full_match(sql_text, '[ \t\r\n]*')
