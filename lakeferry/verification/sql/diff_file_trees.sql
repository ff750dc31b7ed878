-- Both sides of each file, compared by their whole texts.
SELECT workspace_id, file_path,
       CASE WHEN d.side IS NULL THEN 'missing' WHEN s.side IS NULL THEN 'extra'
            WHEN s.file_text IS NULL OR d.file_text IS NULL THEN 'unreadable' WHEN s.file_text = d.file_text THEN 'same'
            WHEN replace(s.file_text, chr(13) || chr(10), chr(10)) = replace(d.file_text, chr(13) || chr(10), chr(10))
            THEN 'line_ends' ELSE 'different' END AS status,
       strlen(s.file_text) AS source_bytes, strlen(d.file_text) AS destination_bytes
FROM (FROM workspace_files WHERE side = 'source') s
FULL JOIN (FROM workspace_files WHERE side = 'destination') d USING (workspace_id, file_path)
