-- One row per element of a network's subnets.
SELECT workspace_id, side, vnet_name, address_space, (place - 1)::INT AS position,
       IF(json_type(subnet, '$.name') = 'VARCHAR', subnet ->> '$.name', NULL) AS subnet_name,
       IF(json_type(subnet, '$.addressPrefix') = 'VARCHAR', subnet ->> '$.addressPrefix', NULL) AS address_prefix,
       [IF(json_type(d, '$.serviceName') = 'VARCHAR', d ->> '$.serviceName', NULL)
        FOR d IN json_extract(coalesce(subnet, '{}'), '$.delegations[*]')] AS delegations,
       coalesce(json_type(subnet, '$.networkSecurityGroup') = 'OBJECT', false) AS has_nsg,
       IF(json_type(subnet, '$.networkSecurityGroup.id') = 'VARCHAR',
          subnet ->> '$.networkSecurityGroup.id', NULL) AS nsg_id
FROM (SELECT *, unnest(subnets) AS subnet, generate_subscripts(subnets, 1) AS place FROM network_records)
