-- The readable source jobs.
SELECT workspace_id, asset_id AS job_id, settings, settings -> '$.tasks[*]' AS tasks
FROM parsed_definitions WHERE side = 'source' AND kind = 'job' AND doc IS NOT NULL
