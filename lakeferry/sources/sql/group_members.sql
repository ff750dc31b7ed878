-- Direct memberships, in lower case.
SELECT DISTINCT workspace_id, side, lower(principal) AS group_name, lower(member) AS member
FROM (SELECT *, unnest(members) AS member FROM workspace_identities WHERE kind = 'group') WHERE member IS NOT NULL
