WITH RECURSIVE edges AS (
    SELECT [d.project, d.dataset, d.view_name] AS src, [ref_project, ref_dataset, ref_name] AS dst
    FROM {{view_dependencies}} AS d
    SEMI JOIN access_entries AS a
        ON a.project = ref_project AND a.dataset = ref_dataset AND a.view_ref.project = d.project
        AND a.view_ref.dataset = d.dataset AND a.view_ref.view_name = d.view_name
), reached (entity_type, entity_name, name, hops) USING KEY (entity_type, entity_name, name) AS (
    SELECT DISTINCT entity_type, entity_name, [project, dataset, object_name], 0::BIGINT
    FROM access_entries
    JOIN deployed_objects USING (project, dataset)
    WHERE entity_type IN ('user', 'group') AND entity_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.entity_type, r.entity_name, e.dst, r.hops + 1
    FROM reached AS r
    JOIN edges AS e ON e.src = r.name
    ANTI JOIN recurring.reached AS known
        ON known.entity_type = r.entity_type AND known.entity_name = r.entity_name
        AND known.name = e.dst
)
SELECT entity_type, entity_name, project, dataset, object_name, hops
FROM reached
JOIN deployed_objects ON name = [project, dataset, object_name]
WHERE table_type <> 'VIEW'
