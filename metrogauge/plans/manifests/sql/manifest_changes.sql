-- Two documents are equal when they have the same values, of the same types, at the same paths.
WITH contents AS (
    SELECT folder, file_name, body,
           list_sort(list([node.fullkey, node.type, node.atom::VARCHAR])) AS content
    FROM {{parsed_manifests}}, LATERAL json_tree(document) node
    WHERE document IS NOT NULL
    GROUP BY ALL
)
SELECT file_name, body
FROM (SELECT * FROM contents WHERE folder = 'incoming')
ANTI JOIN (SELECT content FROM contents WHERE folder = 'stored' AND file_name NOT LIKE 'USA%')
    USING (content)
