-- One credential per request and one row per source location, with the first thing that each lacks.
WITH credentials AS (
    SELECT q.workspace_id, src_account, dst_account,
           IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS connector_id,
           IF(json_type(doc, '$.identity.principalId') = 'VARCHAR', doc ->> '$.identity.principalId', '') AS principal
    FROM migration_requests q
    LEFT JOIN (FROM readable_resources WHERE side = 'destination' AND kind = 'connector') r
           ON r.workspace_id = q.workspace_id AND resource_name = 'ac-' || dst_workspace
    WHERE dst_workspace <> ''
), planned AS (
    SELECT *, 'credential' AS kind, 'adls-credential' AS object_name, NULL::VARCHAR AS url FROM credentials
    UNION ALL
    SELECT c.*, 'location', full_name,
           IF(src_account <> '' AND dst_account <> '',
              replace(storage_url, '@' || src_account || '.', '@' || dst_account || '.'), storage_url)
    FROM credentials c JOIN catalog_objects USING (workspace_id) WHERE side = 'source' AND object_type = 'LOCATION'
)
SELECT workspace_id, kind, object_name, connector_id, url,
       CASE WHEN coalesce(connector_id, '') = '' THEN 'no_connector' WHEN principal IN ('', 'null') THEN 'no_identity'
            WHEN kind = 'credential' THEN 'ready' WHEN coalesce(url, '') = '' THEN 'no_url'
            WHEN EXISTS (FROM readable_resources r WHERE r.workspace_id = p.workspace_id AND side = 'destination'
                         AND r.kind = 'storage' AND (doc -> '$.isHnsEnabled')::VARCHAR = 'true'
                         AND resource_name = regexp_extract_all(url, '^[^@]*@([^.]*)\.', 1)[1])
            THEN 'ready' ELSE 'needs_access' END AS status
FROM planned p
