SELECT file_path, parts[1] AS dataset, left(parts[-1], -4) AS view_name, file_text AS sql_text,
    row_number() OVER (PARTITION BY parts[1], parts[-1] ORDER BY len(parts) DESC, file_path DESC) = 1
        AS is_winner
FROM (SELECT *, string_split(file_path, '/') AS parts FROM sql_files)
WHERE file_path LIKE '%/%.sql'
