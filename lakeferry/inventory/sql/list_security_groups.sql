-- The security groups that each source network refers to.
WITH used AS (
    SELECT workspace_id, vnet_name, nsg_id, string_split(nsg_id, '/')[-1] AS nsg_name, count(*)::INT AS subnets
    FROM subnet_records WHERE side = 'source' AND nsg_id <> '' GROUP BY ALL
), described AS (
    SELECT workspace_id, resource_name AS nsg_name, len(doc -> '$.securityRules[*]')::INT AS rule_count
    FROM readable_resources WHERE side = 'source' AND kind = 'nsg'
)
SELECT workspace_id, vnet_name, nsg_id,
       (row_number() OVER (PARTITION BY workspace_id, vnet_name ORDER BY nsg_id) - 1)::INT AS nsg_index,
       nsg_name, subnets, rule_count
FROM used LEFT JOIN described USING (workspace_id, nsg_name)
