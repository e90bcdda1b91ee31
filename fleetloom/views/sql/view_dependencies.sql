WITH texts AS (
    SELECT project, dataset, object_name AS view_name, view_query AS sql_text
    FROM deployed_objects
    WHERE table_type = 'VIEW'
)
SELECT *, count(*) AS occurrences FROM {{text_references}} GROUP BY ALL
