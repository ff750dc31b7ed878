-- Entries of source resources that the rebuild leaves behind.
WITH records AS (FROM readable_resources WHERE side = 'source'),
lakes AS (FROM storage_records WHERE side = 'source' AND is_lake)
SELECT workspace_id, kind, resource_name, setting, lost::INT AS lost
FROM (
    SELECT workspace_id, kind, resource_name, 'securityRules' AS setting, len(doc -> '$.securityRules[*]') AS lost
    FROM records WHERE kind = 'nsg'
    UNION ALL SELECT workspace_id, 'storage', account, 'cors', cors_rules FROM lakes
    UNION ALL SELECT workspace_id, 'storage', account, 'ipRules', ip_rules FROM lakes
    UNION ALL SELECT workspace_id, kind, resource_name, 'addressPrefixes',
                     len(doc -> '$.addressSpace.addressPrefixes[*]') - 1
              FROM records WHERE kind = 'vnet'
    UNION ALL SELECT workspace_id, 'vnet', vnet_name, 'delegations', sum(len(delegations[2:]))
              FROM subnet_records WHERE side = 'source' GROUP BY ALL
    UNION ALL SELECT workspace_id, kind, resource_name, 'connections',
                     len(doc -> '$.privateLinkServiceConnections[*]') - 1
              FROM records WHERE kind = 'endpoint'
    UNION ALL SELECT workspace_id, kind, resource_name, 'groupIds',
                     len(doc -> '$.privateLinkServiceConnections[0].groupIds[*]') - 1
              FROM records WHERE kind = 'endpoint'
)
WHERE lost > 0
