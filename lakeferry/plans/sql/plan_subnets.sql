-- Each source subnet under the new network.
SELECT workspace_id, position, coalesce(nullif(dst_vnet, ''), 'vnet-' || dst_workspace) AS vnet_name,
       coalesce(nullif(dst_cidr, ''), s.address_space) AS address_space, subnet_name, address_prefix,
       nullif(nullif(delegations[1], ''), 'null') AS delegation, len(delegations[2:])::INT AS dropped_delegations,
       IF(has_nsg, 'nsg-' || dst_workspace, NULL) AS nsg_name
FROM workspace_records JOIN subnet_records s USING (workspace_id, side, vnet_name)
WHERE side = 'source' AND dst_workspace <> ''
