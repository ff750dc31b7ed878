-- The last endpoint by name that leads to each workspace.
SELECT workspace_id, endpoint_name IS NOT NULL AS enabled, endpoint_name, subnet,
       coalesce(nullif(e.group_id, ''), 'ui_api') AS group_id,
       (count(*) OVER (PARTITION BY workspace_id) - 1)::INT AS dropped_endpoints,
       endpoint_name IS NOT NULL AND workspace_id IN (
           SELECT workspace_id FROM readable_resources
           WHERE side = 'source' AND kind = 'dns_zone' AND resource_name = 'privatelink.workspace.example'
       ) AS has_dns_zone
FROM workspace_records LEFT JOIN endpoint_records e USING (workspace_id, id)
WHERE side = 'source'
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY endpoint_name DESC) = 1
