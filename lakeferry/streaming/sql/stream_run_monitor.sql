-- Destination events per hour and state.
SELECT workspace_id, window_start, coalesce(run_state, 'UNKNOWN') AS run_state,
       count(*) FILTER (received_at <= window_start + INTERVAL 3 HOUR) AS events,
       count(*) FILTER (received_at > window_start + INTERVAL 3 HOUR) AS late_events
FROM (SELECT DISTINCT *, date_trunc('hour', event_time) AS window_start FROM run_events)
WHERE side = 'destination' AND event_time IS NOT NULL GROUP BY ALL
