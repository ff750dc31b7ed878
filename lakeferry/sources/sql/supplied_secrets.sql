-- The secrets for which a value file holds a non-empty string.
SELECT workspace_id, scopes.key AS scope_name, secrets.key AS secret_key
FROM migration_requests, json_each(try_cast(secret_values AS JSON)) scopes, json_each(scopes.value) secrets
WHERE json_type(try_cast(secret_values AS JSON)) = 'OBJECT' AND scopes.type = 'OBJECT'
  AND secrets.type = 'VARCHAR' AND (secrets.value ->> '$') <> ''
