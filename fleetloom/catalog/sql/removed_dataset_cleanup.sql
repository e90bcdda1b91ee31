SELECT dataset, view_count AS views_deleted, other_count AS others_deleted,
    (SELECT count(*) FROM access_entries WHERE project = 'mart-prod' AND dataset = d.dataset)
        AS entries_deleted
FROM {{inventory_summary}} AS d
WHERE action = 'delete'
