-- Destination assets that were once recorded as a new id, and no longer are.
WITH lines AS (
    SELECT l.*, m.new_id AS kept_id
    FROM parsed_lines l JOIN latest_ids m USING (workspace_id, kind, old_id) WHERE succeeded AND old_id <> ''
)
SELECT l.workspace_id, l.kind, asset_id, old_id, kept_id,
       l.kind = 'job' AND coalesce(json_type(settings, '$.schedule') = 'OBJECT', false)
           AND (settings ->> '$.schedule.pause_status') IS DISTINCT FROM 'PAUSED' AS active
FROM lines l
JOIN parsed_definitions d ON d.workspace_id = l.workspace_id AND d.kind = l.kind AND asset_id = l.new_id
ANTI JOIN lines k ON k.workspace_id = l.workspace_id AND k.kind = l.kind AND k.kept_id = l.new_id
WHERE side = 'destination'
QUALIFY row_number() OVER (PARTITION BY l.workspace_id, l.kind, asset_id ORDER BY l.line_id DESC) = 1
