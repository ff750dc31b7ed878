-- Every mounted URL compared with every present or migrated location and every other mounted URL of its workspace.
WITH mounted AS (
    SELECT workspace_id,
           rtrim(IF(src_account <> '' AND dst_account <> '',
                    replace(storage_url, '@' || src_account || '.', '@' || dst_account || '.'), storage_url),
                 '/') AS url,
           count(*) AS mounts, min(full_name) AS first_mount
    FROM catalog_objects LEFT JOIN migration_requests USING (workspace_id)
    WHERE side = 'source' AND object_type = 'MOUNT' AND url <> '' GROUP BY ALL
), locations AS (
    SELECT workspace_id, side, full_name,
           rtrim(IF(side = 'source' AND src_account <> '' AND dst_account <> '',
                    replace(storage_url, '@' || src_account || '.', '@' || dst_account || '.'), storage_url),
                 '/') AS url
    FROM catalog_objects o LEFT JOIN migration_requests USING (workspace_id)
    WHERE object_type = 'LOCATION' AND url <> '' AND (side = 'destination' OR side = 'source' AND ddl <> ''
          AND NOT EXISTS (FROM catalog_objects d WHERE d.side = 'destination' AND d.workspace_id = o.workspace_id
                          AND d.full_name = o.full_name))
), compared AS (
    SELECT *,
           (SELECT first([side, full_name] ORDER BY side, length(l.url) DESC, full_name) FROM locations l
            WHERE l.workspace_id = m.workspace_id AND starts_with(m.url || '/', l.url || '/')) AS covering,
           EXISTS (FROM mounted o WHERE o.workspace_id = m.workspace_id AND starts_with(m.url, o.url || '/')) AS inside
    FROM mounted m
)
SELECT workspace_id, url, mounts, first_mount,
       CASE WHEN covering[1] = 'destination' THEN 'covered' WHEN covering[1] = 'source' THEN 'migrated'
            WHEN inside THEN 'nested' ELSE 'create' END AS action,
       covering[2] AS external_location,
       IF(action = 'create',
          'CREATE EXTERNAL LOCATION loc' || regexp_replace(first_mount, '[^A-Za-z0-9]+', '_', 'g') || '_'
          || left(md5(url), 8) || ' URL ''' || replace(replace(url, '\', '\\'), '''', '\''')
          || ''' WITH (STORAGE CREDENTIAL `adls-credential`)', NULL) AS statement
FROM compared
