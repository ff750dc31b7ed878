-- Distinct source assets per area and kind.
SELECT workspace_id, area, kind, count(DISTINCT name) AS assets, min(name) AS first_name, max(name) AS last_name
FROM (
    SELECT workspace_id, side, 'resources' AS area, kind, resource_name AS name FROM cloud_resources
    UNION ALL SELECT workspace_id, side, 'definitions', kind, asset_id FROM asset_definitions
    UNION ALL SELECT workspace_id, side, 'identities', kind, principal FROM workspace_identities
    UNION ALL SELECT workspace_id, side, 'catalog', object_type, full_name FROM catalog_objects
    UNION ALL SELECT workspace_id, side, 'grants', privilege, full_name FROM access_grants
    UNION ALL SELECT workspace_id, side, 'secrets', 'scope', scope_name FROM api_listings WHERE kind = 'secrets'
    UNION ALL SELECT workspace_id, side, 'files',
                     IF(regexp_matches(lower(file_path), '\.(py|sql|scala|r)$'), 'notebook', 'file'), file_path
              FROM workspace_files
    UNION ALL SELECT workspace_id, side, 'storage', 'container', container FROM storage_objects
    UNION ALL SELECT workspace_id, side, 'storage', 'object', container || '/' || object_path FROM storage_objects
)
WHERE side = 'source' AND name IS NOT NULL
GROUP BY ALL
