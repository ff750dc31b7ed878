-- The destination's failures by cause, with what is known about each job that had one.
WITH events AS (
    SELECT DISTINCT event_id, workspace_id, side, job_id, run_state, event_time,
           regexp_replace(regexp_extract(coalesce(error_text, ''), '^[^\r\n]*'), '^ +| +$', '', 'g') AS cause
    FROM run_events WHERE job_id IS NOT NULL AND event_time IS NOT NULL
), failing AS (
    SELECT workspace_id, cause, job_id, count(*) AS times, min(event_time) AS first_time, max(event_time) AS last_time
    FROM events WHERE side = 'destination' AND run_state IN ('FAILED', 'TIMEDOUT') GROUP BY ALL
), originals AS (
    SELECT workspace_id, new_id AS job_id, arg_max(old_id, line_id) AS original
    FROM parsed_lines WHERE kind = 'job' AND succeeded AND old_id <> '' GROUP BY ALL
), judged AS (
    SELECT *,
           EXISTS (FROM events e WHERE e.workspace_id = f.workspace_id AND side = 'source' AND e.job_id = original
                   AND run_state IN ('FAILED', 'TIMEDOUT') AND e.cause = f.cause) AS known,
           EXISTS (FROM events e WHERE e.workspace_id = f.workspace_id AND side = 'destination'
                   AND e.job_id = f.job_id AND run_state = 'SUCCESS' AND event_time > last_time) AS recovered
    FROM failing f LEFT JOIN originals USING (workspace_id, job_id)
)
SELECT workspace_id, cause, sum(times)::BIGINT AS failures, count(*) AS jobs, min(first_time) AS first_seen,
       max(last_time) AS last_seen, count(*) FILTER (original IS NULL) AS unmapped_jobs,
       count(*) FILTER (original IS NOT NULL AND NOT known) AS regressed_jobs,
       count(*) FILTER (NOT recovered) AS open_jobs
FROM judged GROUP BY ALL
