-- Identities and memberships by the sides that have them.
SELECT workspace_id, fact, kind, principal, member,
       CASE WHEN min(side) = 'source' THEN 'create' WHEN max(side) = 'destination' THEN 'extra'
            ELSE 'exists' END AS action
FROM (
    SELECT workspace_id, side, 'identity' AS fact, kind, lower(principal) AS principal, '' AS member
    FROM workspace_identities
    UNION ALL SELECT workspace_id, side, 'membership', 'group', group_name, member FROM group_members
)
WHERE side IN ('source', 'destination') GROUP BY ALL
