-- The open items of each closing step.
WITH active AS (
    SELECT workspace_id, side, asset_id FROM parsed_definitions
    WHERE kind = 'job' AND json_type(settings, '$.schedule') = 'OBJECT'
      AND (settings ->> '$.schedule.pause_status') IS DISTINCT FROM 'PAUSED'
), open_items AS (
    SELECT workspace_id, 1 AS step, 'supply_secrets' AS action
    FROM (SELECT DISTINCT workspace_id, side, scope_name, item AS secret_key FROM listed_items WHERE kind = 'secrets')
    SEMI JOIN (SELECT workspace_id, side, item AS scope_name FROM listed_items WHERE kind = 'scopes')
         USING (workspace_id, side, scope_name)
    ANTI JOIN supplied_secrets USING (workspace_id, scope_name, secret_key)
    WHERE side = 'source'
    UNION ALL
    SELECT workspace_id, 2, 'check_notebooks'
    FROM workspace_files
    ANTI JOIN (FROM workspace_files WHERE side = 'destination') USING (workspace_id, file_path, file_text)
    WHERE side = 'source' AND regexp_matches(lower(file_path), '\.(py|sql|scala|r)$')
    UNION ALL
    SELECT workspace_id, 3, 'test_jobs'
    FROM asset_definitions
    ANTI JOIN (SELECT *, job_id AS asset_id FROM run_events WHERE run_state = 'SUCCESS')
         USING (workspace_id, side, asset_id)
    WHERE side = 'destination' AND kind = 'job'
    UNION ALL
    SELECT workspace_id, 4, 'activate_schedules' FROM active s
    WHERE side = 'source' AND NOT EXISTS (
        FROM latest_ids m JOIN active d ON d.workspace_id = m.workspace_id AND d.asset_id = new_id
        WHERE d.side = 'destination' AND kind = 'job' AND m.workspace_id = s.workspace_id AND old_id = s.asset_id)
    UNION ALL SELECT workspace_id, 5, 'pause_source_jobs' FROM active WHERE side = 'source'
    UNION ALL SELECT workspace_id, 6, 'sync_storage' FROM paired_objects WHERE pending OR differs
    UNION ALL SELECT workspace_id, 7, 'replace_mounts' FROM plan_external_locations, unnest(range(mounts))
              WHERE action <> 'covered'
)
SELECT workspace_id, step, action, count(*) AS items
FROM open_items JOIN migration_requests USING (workspace_id) GROUP BY ALL
