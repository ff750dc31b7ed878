-- Each request's status in each stage, and the source rows that a finished stage read.
WITH stages(stage_no, stage) AS (
    VALUES (1, 'export'), (2, 'infra'), (3, 'notebooks'), (4, 'secrets'), (5, 'jobs'), (6, 'storage')
), inputs AS (
    SELECT workspace_id, stage_no, count(*) AS source_rows
    FROM (
        SELECT workspace_id, side, unnest([1, 2]) AS stage_no FROM cloud_resources
        UNION ALL SELECT workspace_id, side, 3 FROM workspace_files
        UNION ALL SELECT workspace_id, side, 4 FROM api_listings WHERE kind = 'secrets'
        UNION ALL SELECT workspace_id, side, 5 FROM asset_definitions WHERE kind = 'job'
        UNION ALL SELECT workspace_id, side, 6 FROM storage_objects
    )
    WHERE side = 'source' GROUP BY ALL
), decided AS (
    SELECT workspace_id, stage_no, stage,
           CASE WHEN (src_subscription <> '' AND src_group <> '' AND src_workspace <> '' AND src_profile <> ''
                      AND dst_subscription <> '' AND dst_group <> '' AND dst_workspace <> '' AND dst_profile <> '')
                     IS NOT TRUE THEN 'rejected'
                WHEN stage_no <= 2 AND skip_infra OR stage_no >= 3 AND skip_data
                     OR stage_no = 6 AND sync_storage IS NOT TRUE THEN 'skipped'
                WHEN dry_run THEN 'planned'
                WHEN skip_infra IS NOT TRUE
                     AND workspace_id NOT IN (SELECT workspace_id FROM workspace_records WHERE side = 'source')
                     THEN IF(stage_no = 1, 'failed', 'blocked')
                WHEN stage_no = 6 AND (src_account <> '' AND dst_account <> '') IS NOT TRUE THEN 'failed'
                ELSE 'done' END AS status
    FROM migration_requests, stages
)
SELECT decided.*, IF(status = 'done', coalesce(source_rows, 0), NULL) AS input_rows
FROM decided LEFT JOIN inputs USING (workspace_id, stage_no)
