-- Each complete event once.
SELECT DISTINCT event_id, workspace_id, side, job_id, run_id, run_state, event_time, event_time::DATE AS event_date,
       received_at > event_time + INTERVAL 1 HOUR AS arrived_late
FROM run_events WHERE event_time IS NOT NULL AND run_state IS NOT NULL
