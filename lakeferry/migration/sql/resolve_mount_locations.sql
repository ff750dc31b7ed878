-- Every external table compared with every mount and location of its workspace.
WITH objects AS (
    SELECT workspace_id, full_name, object_type, nullif(rtrim(storage_url, '/'), '') AS url,
           regexp_replace(url, '^dbfs:', '') AS path
    FROM catalog_objects WHERE side = 'source'
), resolved AS (
    SELECT t.workspace_id, t.full_name,
           CASE WHEN t.url IS NULL THEN 'no_url' WHEN NOT starts_with(t.path, '/mnt/') THEN 'direct'
                WHEN m.url IS NULL THEN 'broken' ELSE 'mounted' END AS status,
           m.full_name AS mount_point,
           IF(status = 'direct', t.url, m.url || substr(t.path, length(m.full_name) + 1)) AS resolved_url
    FROM objects t
    LEFT JOIN objects m ON m.workspace_id = t.workspace_id AND m.object_type = 'MOUNT' AND m.url IS NOT NULL
     AND starts_with(t.path, '/mnt/') AND starts_with(t.path || '/', m.full_name || '/')
    WHERE t.object_type = 'EXTERNAL'
    QUALIFY row_number() OVER (PARTITION BY t.workspace_id, t.full_name ORDER BY length(m.full_name) DESC) = 1
)
SELECT r.*, l.full_name AS external_location
FROM resolved r
LEFT JOIN objects l
  ON l.workspace_id = r.workspace_id AND l.object_type = 'LOCATION' AND starts_with(resolved_url || '/', l.url || '/')
QUALIFY row_number() OVER (PARTITION BY r.workspace_id, r.full_name ORDER BY length(l.url) DESC, l.full_name) = 1
