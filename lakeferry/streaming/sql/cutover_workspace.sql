-- The latest frozen state of each object against its starting row, and the active jobs against their counterparts.
WITH winners AS (
    SELECT o.* FROM storage_objects o JOIN migration_requests USING (workspace_id)
    WHERE side = 'source' AND modified_at <= freeze_at
    QUALIFY row_number() OVER (PARTITION BY workspace_id, container, object_path
                               ORDER BY modified_at DESC, entry_id DESC) = 1
), starting AS (
    FROM storage_objects WHERE side = 'destination'
    QUALIFY row_number() OVER (PARTITION BY workspace_id, container, object_path ORDER BY entry_id DESC) = 1
), storage AS (
    SELECT workspace_id, count(*) FILTER (s.side IS NULL OR s.modified_at < w.modified_at) AS copied,
           count(*) FILTER (s.modified_at >= w.modified_at AND (s.bytes <> w.bytes OR s.content_md5 <> w.content_md5))
           AS differing
    FROM winners w LEFT JOIN starting s USING (workspace_id, container, object_path) GROUP BY ALL
), jobs AS (
    SELECT s.workspace_id, count(*) AS active, count(*) FILTER (d.doc IS NULL) AS alone
    FROM parsed_definitions s
    LEFT JOIN latest_ids m ON m.workspace_id = s.workspace_id AND m.kind = 'job' AND m.old_id = s.asset_id
    LEFT JOIN (FROM parsed_definitions WHERE side = 'destination' AND kind = 'job') d
           ON d.workspace_id = s.workspace_id AND d.asset_id = m.new_id
    WHERE s.side = 'source' AND s.kind = 'job' AND json_type(s.settings, '$.schedule') = 'OBJECT'
      AND (s.settings ->> '$.schedule.pause_status') IS DISTINCT FROM 'PAUSED'
    GROUP BY ALL
)
SELECT workspace_id, coalesce(copied, 0) AS caught_up, coalesce(differing, 0) AS mismatched,
       coalesce(active, 0) AS active_jobs, coalesce(alone, 0) AS stranded,
       IF(mismatched + stranded = 0, 'CUTOVER', 'BLOCKED') AS status
FROM migration_requests LEFT JOIN storage USING (workspace_id) LEFT JOIN jobs USING (workspace_id)
WHERE freeze_at IS NOT NULL
