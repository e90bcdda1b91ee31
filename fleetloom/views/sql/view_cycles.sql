WITH closure AS {{view_lineage_closure}}, mutual AS (
    SELECT project, dataset, view_name, ref_project, ref_dataset, ref_name FROM closure
    INTERSECT
    SELECT ref_project, ref_dataset, ref_name, project, dataset, view_name FROM closure
)
SELECT project, dataset, view_name,
    min(concat_ws('.', ref_project, ref_dataset, ref_name)) AS cycle_label, count(*) AS cycle_size
FROM mutual
GROUP BY ALL
