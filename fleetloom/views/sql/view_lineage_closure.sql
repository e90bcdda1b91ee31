WITH RECURSIVE edges AS (
    SELECT [project, dataset, view_name] AS src, [ref_project, ref_dataset, ref_name] AS dst
    FROM {{view_dependencies}}
), paths (src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.hops + 1
    FROM paths AS p
    JOIN edges AS e ON e.src = p.dst
    ANTI JOIN recurring.paths AS known ON known.src = p.src AND known.dst = e.dst
)
SELECT src[1] AS project, src[2] AS dataset, src[3] AS view_name, dst[1] AS ref_project,
    dst[2] AS ref_dataset, dst[3] AS ref_name, hops, table_type AS ref_type
FROM paths
LEFT JOIN deployed_objects AS o ON dst = [o.project, o.dataset, o.object_name]
