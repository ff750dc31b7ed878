-- The statement and new URL of each source catalog object.
WITH moves AS (
    SELECT workspace_id, '@' || src_account || '.' AS old_marker, '@' || dst_account || '.' AS new_marker
    FROM migration_requests WHERE src_account <> '' AND dst_account <> ''
)
SELECT workspace_id, full_name, s.object_type,
       CASE s.object_type WHEN 'LOCATION' THEN 1 WHEN 'CATALOG' THEN 2 WHEN 'SCHEMA' THEN 3
            WHEN 'MANAGED' THEN 4 WHEN 'EXTERNAL' THEN 4 ELSE 5 END AS phase,
       CASE WHEN d.side IS NOT NULL THEN 'exists' WHEN coalesce(s.ddl, '') = '' THEN 'no_ddl'
            WHEN s.object_type = 'EXTERNAL' THEN 'register' WHEN s.object_type = 'MANAGED' THEN 'create_and_copy'
            ELSE 'create' END AS action,
       IF(old_marker IS NULL, s.storage_url, replace(s.storage_url, old_marker, new_marker)) AS new_url,
       CASE WHEN action IN ('exists', 'no_ddl') THEN NULL WHEN old_marker IS NULL THEN s.ddl
            ELSE replace(s.ddl, old_marker, new_marker) END AS statement
FROM (FROM catalog_objects WHERE side = 'source' AND object_type <> 'MOUNT') s
LEFT JOIN (FROM catalog_objects WHERE side = 'destination') d USING (workspace_id, full_name)
LEFT JOIN moves USING (workspace_id)
