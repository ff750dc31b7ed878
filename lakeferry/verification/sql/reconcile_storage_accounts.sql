-- Each source lake beside the destination account of its new name.
WITH compared AS (
    SELECT r.workspace_id, r.account, new_name AS new_account, d.account IS NOT NULL AS found,
           [name FOR name IN [
               IF(s.sku IS DISTINCT FROM d.sku, 'sku', NULL),
               IF(s.account_kind IS DISTINCT FROM d.account_kind, 'account_kind', NULL),
               IF(s.access_tier <> d.access_tier, 'access_tier', NULL),
               IF(s.default_action <> d.default_action, 'default_action', NULL),
               IF(list_has_all([trim(c, ' ') FOR c IN d.containers] || [''], [trim(c, ' ') FOR c IN s.containers]),
                  NULL, 'containers'),
               IF(d.is_lake, NULL, 'namespace')
           ] IF name IS NOT NULL AND d.account IS NOT NULL] AS differences
    FROM renamed_lakes r
    JOIN storage_records s ON s.workspace_id = r.workspace_id AND s.side = 'source' AND s.account = r.account
    LEFT JOIN storage_records d ON d.workspace_id = r.workspace_id AND d.side = 'destination' AND d.account = new_name
)
SELECT workspace_id, account, new_account,
       CASE WHEN NOT found THEN 'missing' WHEN len(differences) > 0 THEN 'different' ELSE 'same' END AS status,
       differences
FROM compared
