-- Storage accounts with their defaults filled in.
SELECT workspace_id, side, resource_name AS account,
       coalesce((doc -> '$.isHnsEnabled')::VARCHAR = 'true', false) AS is_lake,
       IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS id,
       IF(json_type(doc, '$.sku.name') = 'VARCHAR', doc ->> '$.sku.name', NULL) AS sku,
       IF(json_type(doc, '$.kind') = 'VARCHAR', doc ->> '$.kind', NULL) AS account_kind,
       IF(json_type(doc, '$.accessTier') = 'VARCHAR', doc ->> '$.accessTier', 'Hot') AS access_tier,
       IF(json_type(doc, '$.networkRuleSet.defaultAction') = 'VARCHAR',
          doc ->> '$.networkRuleSet.defaultAction', 'Allow') AS default_action,
       [c ->> '$.name' FOR c IN json_extract(doc, '$.containers[*]')
        IF json_type(c, '$.name') = 'VARCHAR'] AS containers,
       len(doc -> '$.cors[*]')::INT AS cors_rules,
       len(doc -> '$.networkRuleSet.ipRules[*]')::INT AS ip_rules
FROM readable_resources WHERE kind = 'storage'
