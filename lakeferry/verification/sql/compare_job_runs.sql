-- The finished runs of each mapped job on both sides.
WITH runs AS (
    SELECT workspace_id, side, job_id, run_id, min(event_time) FILTER (run_state = 'STARTED') AS started_at,
           min(event_time) FILTER (run_state <> 'STARTED') AS ended_at,
           first(run_state ORDER BY event_time, event_id) FILTER (run_state <> 'STARTED') AS outcome
    FROM run_events
    WHERE event_time IS NOT NULL AND run_state IN ('STARTED', 'SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')
    GROUP BY ALL
), figures AS (
    SELECT workspace_id, side, job_id, count(*) AS runs,
           count(*) FILTER (outcome IN ('FAILED', 'TIMEDOUT')) AS failures,
           median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (outcome = 'SUCCESS') AS middle
    FROM runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
)
SELECT m.workspace_id, old_id, new_id,
       coalesce(s.runs, 0) AS source_runs, coalesce(s.failures, 0) AS source_failures, s.middle AS source_seconds,
       coalesce(d.runs, 0) AS destination_runs, coalesce(d.failures, 0) AS destination_failures,
       d.middle AS destination_seconds
FROM latest_ids m
LEFT JOIN figures s ON s.workspace_id = m.workspace_id AND s.side = 'source' AND s.job_id = old_id
LEFT JOIN figures d ON d.workspace_id = m.workspace_id AND d.side = 'destination' AND d.job_id = new_id
WHERE kind = 'job' AND old_id <> ''
