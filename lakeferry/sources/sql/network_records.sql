-- Networks with their first address range and their raw subnets.
SELECT workspace_id, side, resource_name AS vnet_name, doc -> '$.subnets[*]' AS subnets,
       IF(json_type(doc, '$.addressSpace.addressPrefixes[0]') = 'VARCHAR',
          doc ->> '$.addressSpace.addressPrefixes[0]', NULL) AS address_space
FROM readable_resources WHERE kind = 'vnet'
