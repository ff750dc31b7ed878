-- Source lakes of requests with a destination workspace, and their new names.
SELECT workspace_id, account, containers,
       (row_number() OVER (PARTITION BY workspace_id ORDER BY account) - 1)::INT AS account_index,
       IF(count(*) OVER (PARTITION BY workspace_id) = 1, nullif(dst_storage_name, ''), NULL) AS requested,
       lower(regexp_replace(dst_workspace, '[^A-Za-z0-9]', '', 'g')) AS base,
       'adls' || account_index AS ending,
       coalesce(requested, left(base || ending, 24)) AS new_name,
       coalesce(requested, left(base, 24 - length(ending)) || ending) AS safe_name
FROM storage_records JOIN migration_requests USING (workspace_id)
WHERE side = 'source' AND is_lake AND dst_workspace <> ''
