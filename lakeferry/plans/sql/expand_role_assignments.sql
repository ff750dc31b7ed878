-- The workspace's and the connector's identity on every destination lake.
WITH holders AS (
    SELECT workspace_id, side, kind, doc ->> '$.identity.principalId' AS principal_id
    FROM readable_resources JOIN migration_requests USING (workspace_id)
    WHERE side = 'destination' AND dst_workspace <> '' AND json_type(doc, '$.identity.principalId') = 'VARCHAR'
      AND resource_name = CASE kind WHEN 'workspace' THEN dst_workspace WHEN 'connector' THEN 'ac-' || dst_workspace END
)
SELECT workspace_id, principal_id, account, max(kind) AS holder, id AS scope_id,
       'Storage Blob Data Contributor' AS role_name
FROM holders JOIN storage_records USING (workspace_id, side)
WHERE is_lake AND principal_id NOT IN ('', 'null') GROUP BY ALL
