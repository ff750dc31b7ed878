-- What the counterpart of each active source job needs.
WITH jobs AS (
    SELECT workspace_id, side, asset_id, settings -> '$.schedule' AS schedule,
           coalesce(json_type(schedule) = 'OBJECT', false) AS scheduled,
           scheduled AND (schedule ->> '$.pause_status') IS DISTINCT FROM 'PAUSED' AS active
    FROM parsed_definitions WHERE kind = 'job' AND doc IS NOT NULL
)
SELECT s.workspace_id, s.asset_id AS old_id, new_id,
       IF(json_type(s.schedule, '$.quartz_cron_expression') = 'VARCHAR',
          s.schedule ->> '$.quartz_cron_expression', NULL) AS cron,
       CASE WHEN new_id IS NULL THEN 'unmapped' WHEN d.side IS NULL THEN 'missing'
            WHEN NOT d.scheduled THEN 'add_schedule' WHEN d.active THEN 'none' ELSE 'activate' END AS destination_action
FROM jobs s
LEFT JOIN latest_ids m ON m.workspace_id = s.workspace_id AND m.kind = 'job' AND m.old_id = s.asset_id
LEFT JOIN jobs d ON d.workspace_id = s.workspace_id AND d.side = 'destination' AND d.asset_id = new_id
WHERE s.side = 'source' AND s.active
