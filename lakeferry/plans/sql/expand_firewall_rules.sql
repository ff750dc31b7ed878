-- Every subnet on every lake that denies by default.
SELECT DISTINCT workspace_id, account, subnet_name,
       '/subscriptions/' || dst_subscription || '/resourceGroups/' || dst_group || '/virtualNetworks/'
       || coalesce(nullif(dst_vnet, ''), 'vnet-' || dst_workspace) || '/subnets/' || subnet_name AS subnet_id
FROM workspace_records
JOIN subnet_records USING (workspace_id, side, vnet_name)
JOIN storage_records USING (workspace_id, side)
WHERE side = 'source' AND dst_subscription <> '' AND dst_group <> '' AND dst_workspace <> ''
  AND is_lake AND default_action = 'Deny' AND subnet_name <> ''
