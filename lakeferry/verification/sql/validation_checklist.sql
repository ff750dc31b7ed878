-- Ten checks per request.
WITH things AS (
    SELECT workspace_id, side, 'notebooks' AS check_name, [file_path, file_text] AS thing FROM workspace_files
    UNION SELECT workspace_id, side, 'storage', [container, object_path] FROM storage_objects
    UNION SELECT workspace_id, side, 'catalog', [full_name, object_type]
          FROM catalog_objects WHERE object_type <> 'MOUNT'
    UNION SELECT workspace_id, side, 'secrets', [scope_name] FROM api_listings WHERE kind = 'secrets'
    UNION SELECT workspace_id, side, 'permissions', [lower(principal), privilege, full_name] FROM access_grants
), counted AS (
    SELECT workspace_id, check_name, count(*) AS wanted, count(d.side) AS found
    FROM (FROM things WHERE side = 'source' AND list_count(thing) = len(thing)) s
    LEFT JOIN (FROM things WHERE side = 'destination') d USING (workspace_id, check_name, thing) GROUP BY ALL
    UNION ALL
    SELECT workspace_id, kind, count(*) FILTER (side = 'source'), count(*) FILTER (side = 'destination')
    FROM asset_definitions WHERE kind IN ('cluster', 'job', 'pipeline', 'warehouse') GROUP BY ALL
    UNION ALL
    SELECT workspace_id, 'runs', count(DISTINCT job_id), count(DISTINCT job_id) FILTER (run_state = 'SUCCESS')
    FROM run_events WHERE side = 'destination' GROUP BY ALL
)
SELECT workspace_id, check_name, coalesce(wanted, 0) AS expected, coalesce(found, 0) AS actual,
       CASE WHEN actual = expected THEN 'PASS' WHEN actual = 0 THEN 'PENDING' ELSE 'FAIL' END AS status
FROM (
    SELECT workspace_id, unnest(['notebooks', 'storage', 'catalog', 'secrets', 'permissions', 'cluster', 'job',
                                 'pipeline', 'warehouse', 'runs']) AS check_name
    FROM migration_requests
)
LEFT JOIN counted USING (workspace_id, check_name)
