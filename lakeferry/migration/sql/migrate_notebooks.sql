-- The destination tree after the import.
SELECT workspace_id, file_path,
       CASE WHEN s.side IS NULL THEN 'kept' WHEN d.side IS NULL THEN 'created' ELSE 'overwritten' END AS action,
       regexp_matches(lower(file_path), '\.(py|sql|scala|r)$') AS is_notebook,
       strlen(coalesce(s.file_text, d.file_text)) AS bytes, coalesce(s.file_text, d.file_text) AS file_text
FROM (FROM workspace_files WHERE side = 'source' AND file_text IS NOT NULL) s
FULL JOIN (FROM workspace_files WHERE side = 'destination') d USING (workspace_id, file_path)
