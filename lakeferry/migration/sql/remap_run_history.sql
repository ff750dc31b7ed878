-- Source events with their job's new id.
SELECT DISTINCT event_id, e.workspace_id, run_id, run_state, event_time, job_id AS old_job_id, new_id AS new_job_id,
       CASE WHEN job_id IS NULL THEN 'no_job' WHEN new_id IS NULL THEN 'unresolved' ELSE 'mapped' END AS status
FROM run_events e
LEFT JOIN latest_ids m ON m.workspace_id = e.workspace_id AND kind = 'job' AND old_id = job_id AND old_id <> ''
WHERE side = 'source'
