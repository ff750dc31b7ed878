-- The tally of each copy run.
WITH runs AS (
    SELECT workspace_id, container, sync_id,
           arg_max(message, line_id) FILTER (starts_with(message, 'END exit=')) AS ending,
           count(*) FILTER (outcome = 'COPIED') AS copied, count(*) FILTER (outcome = 'FAILED') AS failed,
           coalesce(sum(bytes) FILTER (outcome = 'COPIED'), 0)::BIGINT AS copied_bytes, max(logged_at) AS ended,
           (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000000 AS span,
           IF(bool_or(message = 'START auth=sas'), date_trunc('minute', min(logged_at) + INTERVAL 24 HOUR), NULL)
           AS expiry
    FROM parsed_logs GROUP BY ALL
)
SELECT workspace_id, container, sync_id,
       CASE WHEN ending IS NULL THEN 'unfinished' WHEN ending = 'END exit=0' THEN 'success' ELSE 'error' END AS status,
       copied, failed, copied_bytes, (span // 60) || 'm ' || (span % 60) || 's' AS elapsed,
       strftime(expiry, '%Y-%m-%dT%H:%MZ') AS token_expiry, coalesce(ended > expiry, false) AS outlived_token
FROM runs
