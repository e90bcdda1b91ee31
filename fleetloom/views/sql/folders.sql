-- The top-level folders.
SELECT DISTINCT split_part(file_path, '/', 1) AS dataset FROM sql_files WHERE file_path LIKE '%/%'
