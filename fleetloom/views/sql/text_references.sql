-- The references in an enclosing table "texts" of project, dataset, view_name and sql_text.
SELECT project, dataset, view_name, coalesce(nullif(hit['project'], ''), project) AS ref_project,
    hit['dataset'] AS ref_dataset, hit['name'] AS ref_name
FROM (
    SELECT project, dataset, view_name, unnest(regexp_extract_all(
        regexp_replace(sql_text, '(?s)/\*.*?\*/|--[^\n]*', '', 'g'),
        -- The reference pattern, with its word and space classes widened to Unicode.
        ('(?i)(?:FROM|JOIN)[\s]+[`\[]?(?:([\w][-\w]+?)`?[:.])?`?([\w]+?)`?\.`?([\w]+)[`\]]?([\s]|$)')
            .replace('\w', '\pL\pN_').replace('\s', '\t-\r\x85\pZ'),
        ['project', 'dataset', 'name']
    )) AS hit
    FROM texts
)
