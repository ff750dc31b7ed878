-- The outcome of the sync in each container with source objects.
SELECT workspace_id, container, count(*) FILTER (pending) AS copied, count(*) FILTER (action = 'skip') AS skipped,
       count(*) FILTER (action = 'keep_extra') AS extras, coalesce(sum(s_bytes), 0)::BIGINT AS source_bytes,
       coalesce(sum(s_bytes) FILTER (pending), 0)::BIGINT AS copied_bytes, count(*) AS objects_after,
       coalesce(sum(IF(pending, s_bytes, d_bytes)), 0)::BIGINT AS bytes_after
FROM paired_objects JOIN migration_requests USING (workspace_id)
WHERE sync_storage AND src_account <> '' AND dst_account <> ''
GROUP BY ALL HAVING count(s_time) > 0
