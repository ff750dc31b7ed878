-- Every start of a job compared with every start of its twins.
SELECT DISTINCT s.event_id AS source_event_id, d.event_id AS destination_event_id, m.workspace_id, old_id, new_id,
       s.event_time AS source_started, d.event_time AS destination_started
FROM parsed_lines m
JOIN run_events s ON s.workspace_id = m.workspace_id AND s.side = 'source' AND s.job_id = old_id
JOIN run_events d ON d.workspace_id = m.workspace_id AND d.side = 'destination' AND d.job_id = new_id
WHERE kind = 'job' AND succeeded AND old_id <> '' AND s.run_state = 'STARTED' AND d.run_state = 'STARTED'
  AND abs(epoch_us(s.event_time) - epoch_us(d.event_time)) <= 600000000
