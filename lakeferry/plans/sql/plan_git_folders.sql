-- Each source Git folder, with its files compared by their whole texts.
WITH files AS (
    SELECT *, regexp_extract(file_path, '^(/Repos/[^/]+/[^/]+)/', 1) AS repo_path
    FROM workspace_files WHERE repo_path <> ''
), repos AS (
    SELECT s.workspace_id, s.repo_path, lower(string_split(s.repo_path, '/')[3]) AS owner, count(*) AS files,
           count(*) FILTER (s.file_text = d.file_text) AS equal_files
    FROM files s LEFT JOIN (FROM files WHERE side = 'destination') d USING (workspace_id, file_path)
    WHERE s.side = 'source' GROUP BY ALL
)
SELECT *, CASE WHEN equal_files = files THEN 'current'
               WHEN EXISTS (FROM files f WHERE f.side = 'destination' AND f.workspace_id = r.workspace_id
                            AND f.repo_path = r.repo_path) THEN 'pull'
               WHEN EXISTS (FROM workspace_identities i WHERE i.side = 'destination'
                            AND i.workspace_id = r.workspace_id AND lower(i.principal) = r.owner) THEN 'link'
               ELSE 'no_owner' END AS action
FROM repos r
