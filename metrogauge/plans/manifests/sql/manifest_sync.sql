SELECT file_name, coalesce(c.body, s.body) AS body,
       CASE WHEN c.body IS NULL THEN 'kept' WHEN s.folder IS NULL THEN 'added' ELSE 'replaced' END
           AS action
FROM (SELECT * FROM extract_manifests WHERE folder = 'stored') s
FULL JOIN {{manifest_changes}} c USING (file_name)
