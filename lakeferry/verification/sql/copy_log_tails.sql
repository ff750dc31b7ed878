-- The five last lines of each log.
SELECT workspace_id, container,
       row_number() OVER (PARTITION BY workspace_id, container ORDER BY line_id DESC)::INT AS from_end,
       line_id, sync_id, logged_at, message, count(*) OVER (PARTITION BY workspace_id, container) AS log_lines
FROM parsed_logs QUALIFY from_end <= 5
