-- Least-squares lines per workspace and overall, applied to the pending objects.
WITH fits AS (
    SELECT workspace_id, count(*) AS examples, count(DISTINCT bytes) > 1 AS varied,
           regr_intercept(millis, bytes / 1048576) AS intercept, regr_slope(millis, bytes / 1048576) AS slope
    FROM parsed_logs WHERE outcome = 'COPIED' GROUP BY ROLLUP (workspace_id)
), chosen AS (
    SELECT p.workspace_id, coalesce(s_bytes, 0) AS bytes, coalesce(own.examples, 0) AS examples,
           IF(own.examples >= 30 AND own.varied, 'own', 'pooled') AS model,
           CASE WHEN model = 'own' THEN own.intercept WHEN pooled.varied THEN pooled.intercept END AS overhead_ms,
           CASE WHEN model = 'own' THEN own.slope WHEN pooled.varied THEN pooled.slope END AS ms_per_mb
    FROM paired_objects p
    LEFT JOIN fits own ON own.workspace_id = p.workspace_id
    LEFT JOIN fits pooled ON pooled.workspace_id IS NULL
    WHERE pending
)
SELECT workspace_id, model, examples, overhead_ms, ms_per_mb, count(*) AS pending_objects,
       sum(bytes)::BIGINT AS pending_bytes,
       sum(greatest(overhead_ms + ms_per_mb * bytes / 1048576, 0)) FILTER (ms_per_mb IS NOT NULL) AS forecast_ms
FROM chosen GROUP BY ALL
