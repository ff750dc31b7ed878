-- Days with more than three failures at the destination.
SELECT workspace_id, event_time::DATE AS alert_date, count(*) AS failures, count(DISTINCT job_id) AS jobs,
       min(event_time) AS first_failure_at, list(event_time ORDER BY event_time)[4] AS crossed_at
FROM (SELECT DISTINCT * FROM run_events)
WHERE side = 'destination' AND run_state IN ('FAILED', 'TIMEDOUT') AND event_time IS NOT NULL
GROUP BY ALL HAVING count(*) > 3
