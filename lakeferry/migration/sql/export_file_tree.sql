-- Every source file with a text is written, whatever its path looks like.
SELECT workspace_id, file_path, IF(file_text IS NULL, 'unreadable', 'written') AS status, strlen(file_text) AS bytes
FROM workspace_files WHERE side = 'source'
