-- Successful, empty and failed list calls.
SELECT workspace_id, side, kind, count(*) FILTER (verdict = 'ok') AS ok_calls,
       count(*) FILTER (verdict = 'empty') AS empty_calls, count(*) FILTER (verdict = 'failed') AS failed_calls,
       coalesce(sum(size), 0)::BIGINT AS elements,
       CASE WHEN failed_calls = count(*) THEN 'FAILED' WHEN failed_calls > 0 THEN 'PARTIAL'
            WHEN ok_calls = 0 THEN 'EMPTY' ELSE 'OK' END AS status
FROM (
    SELECT workspace_id, side, kind, len(elements) AS size,
           CASE WHEN size > 0 THEN 'ok' WHEN body_type IN ('ARRAY', 'OBJECT') THEN 'empty' ELSE 'failed' END AS verdict
    FROM listing_arrays
)
GROUP BY workspace_id, side, kind
