-- The number of things of each kind on both sides.
SELECT workspace_id, area, kind, count(*) FILTER (side = 'source') AS source_count,
       count(*) FILTER (side = 'destination') AS destination_count, destination_count - source_count AS drift,
       destination_count || '/' || source_count AS progress
FROM (
    SELECT workspace_id, side, 'files' AS area, 'file' AS kind FROM workspace_files
    UNION ALL SELECT workspace_id, side, 'definitions', kind FROM asset_definitions
    UNION ALL SELECT workspace_id, side, 'catalog', object_type FROM catalog_objects
    UNION ALL SELECT workspace_id, side, 'secrets', 'scopes' FROM listed_items
              WHERE kind = 'scopes' GROUP BY workspace_id, side, item
    UNION ALL SELECT workspace_id, side, 'secrets', 'secrets' FROM listed_items
              WHERE kind = 'secrets' AND scope_name IS NOT NULL GROUP BY workspace_id, side, scope_name, item
)
WHERE side IN ('source', 'destination') GROUP BY workspace_id, area, kind
