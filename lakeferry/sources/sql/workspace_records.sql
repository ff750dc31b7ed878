-- Each request with the workspace record that it names on either side.
SELECT q.*, r.side,
       IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS id,
       IF(json_type(doc, '$.location') = 'VARCHAR', doc ->> '$.location', NULL) AS location,
       IF(json_type(doc, '$.sku.name') = 'VARCHAR', doc ->> '$.sku.name', NULL) AS sku,
       IF(json_type(doc, '$.publicNetworkAccess') = 'VARCHAR', doc ->> '$.publicNetworkAccess', 'Enabled') AS access,
       IF(json_type(doc, '$.requiredNsgRules') = 'VARCHAR', doc ->> '$.requiredNsgRules', 'AllRules') AS nsg_rules,
       doc -> '$.parameters.enableNoPublicIp.value' AS ip_flag,
       IF(json_type(ip_flag) = 'BOOLEAN', ip_flag::VARCHAR = 'true', NULL) AS no_public_ip,
       doc -> '$.parameters.customVirtualNetworkId.value' AS vnet_id,
       IF(json_type(vnet_id) = 'VARCHAR' AND (vnet_id ->> '$') NOT IN ('', 'null'),
          string_split(vnet_id ->> '$', '/')[-1], NULL) AS vnet_name
FROM migration_requests q
JOIN readable_resources r ON r.workspace_id = q.workspace_id AND r.kind = 'workspace'
 AND r.resource_name = CASE r.side WHEN 'source' THEN q.src_workspace WHEN 'destination' THEN q.dst_workspace END
