-- Each key of a listed scope, with a placeholder unless the value file has it.
WITH scopes AS (
    SELECT workspace_id, item AS scope_name, bool_or(side = 'destination') AS scope_existed
    FROM listed_items WHERE kind = 'scopes' GROUP BY ALL HAVING bool_or(side = 'source')
), listed_keys AS (
    SELECT DISTINCT workspace_id, scope_name, item AS secret_key
    FROM listed_items WHERE kind = 'secrets' AND side = 'source'
)
SELECT workspace_id, scope_name, secret_key, IF(v.secret_key IS NULL, 'placeholder', 'migrated') AS status,
       IF(v.secret_key IS NULL, 'PLACEHOLDER_MIGRATE_ME_' || floor(epoch(started_at))::BIGINT, NULL) AS placeholder,
       scope_existed
FROM listed_keys
JOIN scopes USING (workspace_id, scope_name)
JOIN migration_requests USING (workspace_id)
LEFT JOIN supplied_secrets v USING (workspace_id, scope_name, secret_key)
