-- The ids inside tasks and their replacements.
SELECT r.workspace_id, job_id, task_position, ref_kind, old_ref, coalesce(new_id, old_ref) AS new_ref,
       new_id IS NOT NULL AS resolved
FROM (
    SELECT *, unnest(['cluster', 'job', 'pipeline', 'warehouse']) AS ref_kind,
           unnest([cluster_ref, job_ref, flow_ref, warehouse_ref]) AS old_ref
    FROM source_tasks
) r
LEFT JOIN latest_ids m ON m.workspace_id = r.workspace_id AND m.kind = ref_kind AND m.old_id = old_ref
WHERE old_ref <> ''
