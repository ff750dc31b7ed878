-- Files and bytes per extension.
WITH named AS (
    SELECT *, string_split(string_split(file_path, '/')[-1], '.') AS parts,
           IF(len(parts) > 1, lower(parts[-1]), '') AS extension
    FROM workspace_files
)
SELECT workspace_id, side, extension, extension IN ('py', 'sql', 'scala', 'r') AS is_notebook, count(*) AS files,
       count(*) - count(file_text) AS unreadable, count(*) FILTER (file_text = '') AS empty_files,
       coalesce(sum(strlen(file_text)), 0)::BIGINT AS bytes
FROM named GROUP BY ALL
