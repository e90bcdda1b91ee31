-- The deployed objects of the project that the folder describes.
SELECT dataset, object_name AS view_name, table_type, view_query
FROM deployed_objects
WHERE project = 'mart-prod'
