-- The main settings of each consolidated config.
SELECT w.workspace_id, location, sku, access AS public_access, nsg_rules, no_public_ip, w.vnet_name, address_space,
       coalesce(len(subnets), 0)::INT AS subnet_count,
       coalesce((SELECT list(account ORDER BY account) FROM storage_records s
                 WHERE s.workspace_id = w.workspace_id AND s.side = 'source' AND is_lake), []) AS storage_accounts,
       EXISTS (FROM readable_resources c
               WHERE c.workspace_id = w.workspace_id AND c.side = 'source' AND c.kind = 'connector') AS has_connector,
       EXISTS (FROM endpoint_records e WHERE e.workspace_id = w.workspace_id AND e.id = w.id) AS has_endpoint
FROM workspace_records w LEFT JOIN network_records USING (workspace_id, side, vnet_name)
WHERE side = 'source'
