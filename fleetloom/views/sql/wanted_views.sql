-- The file that defines each view.
SELECT * FROM {{sql_folder_scan}} WHERE is_winner
