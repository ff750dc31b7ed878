-- The frozen source compared with the destination.
WITH entries AS (
    SELECT *, side = 'source' AND modified_at > freeze_at AS late
    FROM storage_objects JOIN migration_requests USING (workspace_id) WHERE freeze_at IS NOT NULL
), latest AS (
    FROM entries WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY workspace_id, side, container, object_path ORDER BY entry_id DESC) = 1
), compared AS (
    SELECT workspace_id, count(*) AS frozen,
           count(*) FILTER (d.modified_at IS NULL OR d.modified_at < s.modified_at) AS copied,
           count(*) FILTER (d.modified_at >= s.modified_at AND (d.bytes <> s.bytes OR d.content_md5 <> s.content_md5))
           AS mismatched
    FROM (FROM latest WHERE side = 'source') s
    LEFT JOIN (FROM latest WHERE side = 'destination') d USING (workspace_id, container, object_path)
    GROUP BY ALL
), changed AS (
    SELECT workspace_id, count(DISTINCT (container, object_path)) AS late_changes FROM entries WHERE late GROUP BY ALL
)
SELECT workspace_id, coalesce(frozen, 0) AS frozen, coalesce(copied, 0) AS copied,
       coalesce(mismatched, 0) AS mismatched, coalesce(late_changes, 0) AS late_changes,
       IF(mismatched > 0, 'BLOCKED', 'CUTOVER') AS status
FROM migration_requests NATURAL LEFT JOIN compared NATURAL LEFT JOIN changed WHERE freeze_at IS NOT NULL
