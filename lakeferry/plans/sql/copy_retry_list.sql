-- The failed attempts after each object's last successful copy.
WITH failing AS (
    SELECT workspace_id, container, object_path, count(*) AS failures, arg_max(logged_at, line_id) AS last_failed_at
    FROM parsed_logs f
    WHERE outcome = 'FAILED' AND NOT EXISTS (
        FROM parsed_logs c WHERE c.outcome = 'COPIED' AND c.line_id > f.line_id
        AND c.workspace_id = f.workspace_id AND c.container = f.container AND c.object_path = f.object_path)
    GROUP BY ALL
)
SELECT failing.*, CASE WHEN s_time IS NULL THEN 'gone' WHEN pending THEN 'retry' ELSE 'present' END AS action
FROM failing LEFT JOIN paired_objects USING (workspace_id, container, object_path)
