-- The source's data lake accounts, numbered by name.
SELECT workspace_id, account,
       (row_number() OVER (PARTITION BY workspace_id ORDER BY account) - 1)::INT AS account_index,
       sku, account_kind, access_tier, default_action, containers, cors_rules, ip_rules
FROM storage_records WHERE side = 'source' AND is_lake
