-- Source starts after the freeze.
SELECT DISTINCT event_id, workspace_id, job_id, run_id, trigger_type, event_time,
       (epoch_us(event_time) - epoch_us(freeze_at)) // 60000000 AS minutes_after
FROM run_events JOIN migration_requests USING (workspace_id)
WHERE side = 'source' AND run_state = 'STARTED' AND event_time > freeze_at
