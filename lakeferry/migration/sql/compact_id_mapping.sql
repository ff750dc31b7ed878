-- One row per asset from all its mapping lines.
WITH grouped AS (
    SELECT workspace_id, kind, old_id, bool_or(succeeded) AS mapped,
           last(new_id ORDER BY succeeded, line_id) AS winner, last(asset_name ORDER BY succeeded, line_id) AS name,
           count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
           coalesce(list(DISTINCT new_id ORDER BY new_id) FILTER (succeeded), []) AS created
    FROM parsed_lines WHERE old_id <> '' GROUP BY ALL
)
SELECT workspace_id, kind, old_id, IF(mapped, winner, NULL) AS new_id, name AS asset_name,
       IF(mapped, 'mapped', 'failed') AS status, attempts, failures,
       [id FOR id IN created IF id <> winner] AS superseded
FROM grouped
