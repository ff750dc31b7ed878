-- Source endpoints with what their first connection leads to.
SELECT workspace_id, resource_name AS endpoint_name, doc -> '$.privateLinkServiceConnections[0]' AS link,
       IF(json_type(link, '$.privateLinkServiceId') = 'VARCHAR', link ->> '$.privateLinkServiceId', NULL) AS id,
       IF(json_type(link, '$.groupIds[0]') = 'VARCHAR', link ->> '$.groupIds[0]', NULL) AS group_id,
       IF(json_type(doc, '$.subnet.id') = 'VARCHAR', string_split(doc ->> '$.subnet.id', '/')[-1], NULL) AS subnet
FROM readable_resources WHERE kind = 'endpoint' AND side = 'source'
