-- A path with more edges than there are views with needs must run through a cycle.
WITH RECURSIVE wanted AS {{wanted_views}}, needs AS (
    SELECT r.*
    FROM {{file_references}} AS r
    JOIN wanted AS w ON ref_project = 'mart-prod' AND w.dataset = ref_dataset AND w.view_name = ref_name
), bound AS (
    SELECT count(DISTINCT [dataset, view_name]) FROM needs
), path_lengths AS (
    SELECT dataset, view_name, 0::BIGINT AS length FROM wanted
    UNION
    SELECT n.dataset, n.view_name, length + 1
    FROM path_lengths AS p
    JOIN needs AS n ON ref_dataset = p.dataset AND ref_name = p.view_name
    WHERE length <= (FROM bound)
)
SELECT dataset, view_name,
    (SELECT count(*) FROM needs WHERE dataset = p.dataset AND view_name = p.view_name) AS needed_views,
    if(max(length) <= (FROM bound), max(length), NULL) AS wave
FROM path_lengths AS p
GROUP BY dataset, view_name
