-- The distinct references of each view that the folder asks for.
WITH texts AS (SELECT 'mart-prod' AS project, * FROM {{wanted_views}})
SELECT DISTINCT * FROM {{text_references}}
