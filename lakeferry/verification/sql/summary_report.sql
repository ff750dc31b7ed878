-- Eight totals per request.
WITH notebooks AS (
    SELECT workspace_id, count(s.file_text) AS exported, count(*) FILTER (s.file_text = d.file_text) AS verified
    FROM (FROM workspace_files WHERE side = 'source') s
    LEFT JOIN (FROM workspace_files WHERE side = 'destination') d USING (workspace_id, file_path)
    WHERE regexp_matches(lower(file_path), '\.(py|sql|scala|r)$') GROUP BY ALL
), jobs AS (
    SELECT workspace_id, count(DISTINCT old_id) FILTER (succeeded) AS mapped, count(DISTINCT old_id) AS tried
    FROM parsed_lines WHERE kind = 'job' AND old_id <> '' GROUP BY ALL
), objects AS (
    SELECT workspace_id, sum(s_bytes) AS source_bytes, sum(s_bytes) FILTER (pending) AS pending_bytes
    FROM paired_objects GROUP BY ALL
), copies AS (
    SELECT workspace_id, sum(bytes) FILTER (outcome = 'COPIED') AS copied_bytes,
           count(*) FILTER (starts_with(message, 'END exit=') AND message <> 'END exit=0') AS errors
    FROM parsed_logs GROUP BY ALL
)
SELECT workspace_id, unnest(['notebooks', 'notebooks', 'jobs', 'jobs', 'storage', 'storage', 'copy', 'copy']) AS area,
       unnest(['exported', 'verified', 'mapped', 'failed', 'source_bytes', 'pending_bytes', 'copied_bytes', 'errors'])
       AS metric,
       unnest([coalesce(n, 0)::BIGINT FOR n IN
               [exported, verified, mapped, tried - mapped, source_bytes, pending_bytes, copied_bytes, errors]])
       AS amount
FROM migration_requests
NATURAL LEFT JOIN notebooks NATURAL LEFT JOIN jobs NATURAL LEFT JOIN objects NATURAL LEFT JOIN copies
