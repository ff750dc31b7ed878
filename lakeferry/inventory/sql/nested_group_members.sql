-- Members at any depth, by a search that keeps the first (shortest) way to each of them.
WITH RECURSIVE contained(workspace_id, group_name, member, depth) USING KEY (workspace_id, group_name, member) AS (
    SELECT workspace_id, group_name, member, 1 FROM group_members WHERE side = 'source'
    UNION ALL
    SELECT DISTINCT c.workspace_id, c.group_name, m.member, c.depth + 1
    FROM contained c
    JOIN group_members m ON m.workspace_id = c.workspace_id AND m.side = 'source' AND m.group_name = c.member
    ANTI JOIN recurring.contained seen
      ON seen.workspace_id = c.workspace_id AND seen.group_name = c.group_name AND seen.member = m.member
), known_names AS (
    SELECT workspace_id, lower(principal) AS member, bool_or(kind = 'group') AS is_group
    FROM workspace_identities WHERE side = 'source' GROUP BY ALL
)
SELECT workspace_id, group_name, member, depth, is_group IS NOT NULL AS known
FROM contained LEFT JOIN known_names USING (workspace_id, member) WHERE is_group IS NOT TRUE
