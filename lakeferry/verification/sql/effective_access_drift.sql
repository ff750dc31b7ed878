-- Every right of every user on both sides, spelled out and then counted.
WITH RECURSIVE users AS (
    SELECT DISTINCT workspace_id, lower(principal) AS principal
    FROM workspace_identities WHERE side = 'source' AND kind <> 'group'
), holders AS (
    SELECT workspace_id, principal, unnest(['source', 'destination']) AS side, principal AS member FROM users
    UNION SELECT workspace_id, principal, side, group_name
          FROM holders JOIN group_members USING (workspace_id, side, member)
), rights AS (
    SELECT h.workspace_id, h.principal, privilege, full_name, bool_or(h.side = 'source') AS had,
           bool_or(h.side = 'destination') AS has
    FROM holders h
    JOIN access_grants g ON g.workspace_id = h.workspace_id AND g.side = h.side AND lower(g.principal) = h.member
    GROUP BY ALL
)
SELECT workspace_id, principal, count(*) FILTER (had) AS source_rights, count(*) FILTER (has) AS destination_rights,
       count(*) FILTER (had AND NOT has) AS lost, count(*) FILTER (has AND NOT had) AS gained
FROM users LEFT JOIN rights USING (workspace_id, principal) GROUP BY ALL
