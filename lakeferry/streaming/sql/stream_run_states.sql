-- The earliest start and end of each run.
WITH runs AS (
    SELECT workspace_id, side, run_id, min(job_id) AS job_id,
           min(event_time) FILTER (run_state = 'STARTED') AS started_at,
           min(event_time) FILTER (run_state <> 'STARTED') AS ended_at,
           coalesce(first(run_state ORDER BY event_time, event_id) FILTER (run_state <> 'STARTED'), 'RUNNING')
           AS outcome,
           (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS span
    FROM run_events
    WHERE event_time IS NOT NULL AND run_state IN ('STARTED', 'SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
    GROUP BY workspace_id, side, run_id
)
SELECT * EXCLUDE (span), IF(ended_at >= started_at, (span // 60) || 'm ' || (span % 60) || 's', NULL) AS elapsed
FROM runs
