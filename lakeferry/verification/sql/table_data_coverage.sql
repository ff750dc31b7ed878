-- Every table compared with every source object of its container.
WITH located AS (
    SELECT workspace_id, full_name, rtrim(storage_url, '/') AS url,
           regexp_extract(url, '^abfss://([^@]+)@', 1) AS container,
           'abfss://' || container || '@' || src_account || '.dfs.example/' AS root,
           substr(url, length(root) + 1) || '/' AS folder
    FROM catalog_objects JOIN migration_requests USING (workspace_id)
    WHERE side = 'source' AND object_type IN ('MANAGED', 'EXTERNAL') AND src_account <> ''
      AND container <> '' AND starts_with(url, root)
)
SELECT t.workspace_id, full_name, count(s_time) AS files, coalesce(sum(s_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (pending) AS pending_files, coalesce(sum(s_bytes) FILTER (pending), 0)::BIGINT AS pending_bytes,
       CASE WHEN files = 0 THEN 'no_data' WHEN pending_files = 0 THEN 'complete'
            WHEN pending_files = files THEN 'not_copied' ELSE 'partial' END AS status
FROM located t
LEFT JOIN paired_objects o
  ON o.workspace_id = t.workspace_id AND o.container = t.container AND starts_with(object_path, folder)
GROUP BY t.workspace_id, full_name
