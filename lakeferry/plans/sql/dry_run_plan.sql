-- What a data run would do with files, jobs and objects.
WITH things AS (
    SELECT s.workspace_id, 'files' AS area,
           CASE WHEN s.file_text IS NULL THEN 'unreadable' WHEN d.side IS NULL THEN 'create'
                ELSE 'overwrite' END AS action,
           strlen(s.file_text) AS size
    FROM workspace_files s
    LEFT JOIN workspace_files d
      ON d.workspace_id = s.workspace_id AND d.file_path = s.file_path AND d.side = 'destination'
    WHERE s.side = 'source'
    UNION ALL
    SELECT j.workspace_id, 'jobs',
           CASE WHEN doc IS NULL THEN 'unreadable' WHEN new_id IS NULL THEN 'create' ELSE 'exists' END, 0
    FROM parsed_definitions j
    LEFT JOIN latest_ids m ON m.workspace_id = j.workspace_id AND m.kind = 'job' AND m.old_id = j.asset_id
    WHERE j.side = 'source' AND j.kind = 'job'
    UNION ALL
    SELECT workspace_id, 'storage', action, IF(action = 'keep_extra', d_bytes, s_bytes)
    FROM paired_objects JOIN migration_requests USING (workspace_id) WHERE sync_storage
)
SELECT workspace_id, area, action, count(*) AS items, coalesce(sum(size), 0)::BIGINT AS bytes
FROM things JOIN migration_requests USING (workspace_id) WHERE skip_data IS NOT TRUE GROUP BY ALL
