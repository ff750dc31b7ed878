-- The first subnet of each name on both sides.
WITH subnets AS (
    SELECT workspace_id, side, subnet_name, address_prefix, has_nsg, list_sort(list_distinct(delegations)) AS services
    FROM workspace_records JOIN subnet_records USING (workspace_id, side, vnet_name) WHERE subnet_name <> ''
    QUALIFY row_number() OVER (PARTITION BY workspace_id, side, subnet_name ORDER BY position) = 1
), compared AS (
    SELECT workspace_id, subnet_name, s.side IS NOT NULL AS at_source, d.side IS NOT NULL AS at_destination,
           [name FOR name IN [IF(s.address_prefix IS DISTINCT FROM d.address_prefix, 'prefix', NULL),
                              IF(s.services <> d.services, 'delegations', NULL),
                              IF(s.has_nsg <> d.has_nsg, 'nsg', NULL)]
            IF name IS NOT NULL AND s.side IS NOT NULL AND d.side IS NOT NULL] AS differences
    FROM (FROM subnets WHERE side = 'source') s
    FULL JOIN (FROM subnets WHERE side = 'destination') d USING (workspace_id, subnet_name)
)
SELECT workspace_id, subnet_name,
       CASE WHEN NOT at_destination THEN 'missing' WHEN NOT at_source THEN 'extra'
            WHEN len(differences) > 0 THEN 'different' ELSE 'same' END AS status,
       differences
FROM compared
