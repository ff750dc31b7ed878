-- What keeps each frozen source from being deleted.
WITH facts AS (
    SELECT workspace_id,
           greatest(freeze_at, (SELECT max(event_time) FROM run_events e WHERE e.workspace_id = q.workspace_id
                                AND side = 'source' AND run_state = 'STARTED')) AS quiet_since,
           (SELECT count(*) FROM paired_objects o
            WHERE o.workspace_id = q.workspace_id AND (pending OR differs)) AS objects_left,
           EXISTS (FROM access_grants g WHERE g.workspace_id = q.workspace_id AND side = 'source'
                   AND principal IS NOT NULL AND privilege NOT IN ('SELECT', 'USE CATALOG', 'USE SCHEMA', 'EXECUTE'))
           AS writable,
           EXISTS (FROM parsed_definitions d WHERE d.workspace_id = q.workspace_id AND side = 'source' AND kind = 'job'
                   AND json_type(settings, '$.schedule') = 'OBJECT'
                   AND (settings ->> '$.schedule.pause_status') IS DISTINCT FROM 'PAUSED') AS scheduled,
           workspace_id IN (SELECT workspace_id FROM reconcile_secrets
                            WHERE status IN ('missing', 'incomplete', 'unverified')) AS secrets_left,
           coalesce(checks, []) AS open_checks,
           (SELECT max(received_at) FROM run_events) AS latest
    FROM migration_requests q
    LEFT JOIN (SELECT workspace_id, list(check_name ORDER BY check_name) AS checks
               FROM validation_checklist WHERE status <> 'PASS' GROUP BY ALL) USING (workspace_id)
    WHERE freeze_at IS NOT NULL
)
SELECT workspace_id, quiet_since, objects_left, open_checks,
       [name FOR name IN [IF(quiet_since + INTERVAL 14 DAY <= latest, NULL, 'recently_active'),
                          IF(writable, 'writable', NULL), IF(scheduled, 'scheduled_jobs', NULL),
                          IF(secrets_left, 'secrets_left', NULL), IF(objects_left > 0, 'objects_left', NULL),
                          IF(len(open_checks) > 0, 'open_checks', NULL)]
        IF name IS NOT NULL] AS blockers,
       len(blockers) = 0 AS ready
FROM facts
