-- Sessions found by walking each log line by line.
WITH marked AS (
    SELECT *, coalesce(logged_at > lag(logged_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM parsed_logs WINDOW in_order AS (PARTITION BY workspace_id, container ORDER BY logged_at, line_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY workspace_id, container ORDER BY logged_at, line_id) AS session_no
    FROM marked
)
SELECT workspace_id, container, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS log_lines,
       count(*) FILTER (outcome = 'COPIED') AS copied, count(*) FILTER (outcome = 'FAILED') AS failed,
       coalesce(sum(bytes) FILTER (outcome = 'COPIED'), 0)::BIGINT AS copied_bytes
FROM numbered GROUP BY workspace_id, container, session_no
