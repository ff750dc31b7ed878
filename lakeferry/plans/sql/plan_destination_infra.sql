-- The resources that each plannable request needs, and whether they exist.
WITH moves AS (
    SELECT * FROM workspace_records
    WHERE side = 'source' AND dst_subscription <> '' AND dst_group <> '' AND dst_workspace <> ''
), needed AS (
    SELECT workspace_id, 1 AS step, 0 AS ordinal, 'group' AS kind, dst_group AS resource_name FROM moves
    UNION ALL SELECT workspace_id, 2, 0, 'vnet', coalesce(nullif(dst_vnet, ''), 'vnet-' || dst_workspace)
              FROM moves WHERE vnet_name IS NOT NULL
    UNION ALL SELECT workspace_id, 3, 0, 'nsg', 'nsg-' || dst_workspace FROM moves WHERE vnet_name IS NOT NULL
    UNION ALL SELECT workspace_id, 4, 0, 'workspace', dst_workspace FROM moves
    UNION ALL SELECT workspace_id, 5, account_index, 'storage', new_name FROM renamed_lakes
    UNION ALL SELECT workspace_id, 6, 0, 'connector', 'ac-' || dst_workspace FROM moves WHERE workspace_id IN (
                  SELECT workspace_id FROM renamed_lakes
                  UNION SELECT workspace_id FROM readable_resources WHERE side = 'source' AND kind = 'connector')
    UNION ALL SELECT workspace_id, 7, 0, 'endpoint', 'pe-' || dst_workspace
              FROM moves SEMI JOIN endpoint_records USING (workspace_id, id) WHERE vnet_name IS NOT NULL
)
SELECT workspace_id, step, ordinal, kind, resource_name, coalesce(nullif(dst_location, ''), location) AS location,
       IF(present.doc IS NULL, 'create', 'exists') AS action
FROM needed JOIN moves USING (workspace_id)
LEFT JOIN (FROM readable_resources WHERE side = 'destination') present USING (workspace_id, kind, resource_name)
