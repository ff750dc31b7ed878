-- The closing summary of a data run.
WITH files AS (
    SELECT workspace_id, count(file_text) AS notebooks FROM workspace_files
    WHERE side = 'source' AND regexp_matches(lower(file_path), '\.(py|sql|scala|r)$') GROUP BY ALL
), items AS (
    SELECT workspace_id, count(DISTINCT item) FILTER (kind = 'scopes') AS scopes,
           count(DISTINCT item) FILTER (kind = 'jobs') AS jobs
    FROM listed_items WHERE side = 'source' GROUP BY ALL
), objects AS (
    SELECT workspace_id, count(DISTINCT container) AS found, coalesce(sum(s_bytes), 0)::BIGINT AS bytes
    FROM paired_objects WHERE s_time IS NOT NULL GROUP BY ALL
)
SELECT workspace_id, coalesce(notebooks, 0) AS notebooks, coalesce(scopes, 0) AS scopes, coalesce(jobs, 0) AS jobs,
       CASE WHEN sync_storage IS NOT TRUE THEN 'skipped'
            WHEN (src_account <> '' AND dst_account <> '') IS NOT TRUE THEN 'missing_accounts'
            WHEN found IS NULL THEN 'no_containers' ELSE 'complete' END AS storage_status,
       IF(storage_status = 'complete', found, NULL) AS containers,
       IF(storage_status = 'complete', bytes >> 30, NULL) AS total_gb
FROM migration_requests NATURAL LEFT JOIN files NATURAL LEFT JOIN items NATURAL LEFT JOIN objects
WHERE src_profile <> '' AND dst_profile <> ''
