-- Every unmapped source job compared with every unmapped destination job of its workspace.
WITH unmapped AS (
    SELECT workspace_id, side, asset_id,
           [t ->> '$' FOR t IN list_prepend(settings -> '$.name', settings -> '$.tasks[*].task_key')
            IF json_type(t) = 'VARCHAR'] AS texts,
           list_distinct([lower(word) FOR word IN regexp_extract_all(array_to_string(texts, ' '), '[A-Za-z0-9]+')])
           AS tokens
    FROM parsed_definitions j
    WHERE kind = 'job' AND doc IS NOT NULL AND NOT EXISTS (
        FROM parsed_lines m WHERE m.workspace_id = j.workspace_id AND m.kind = 'job' AND succeeded AND old_id <> ''
        AND asset_id = IF(side = 'source', old_id, new_id))
), compared AS (
    SELECT workspace_id, s.asset_id AS old_id, d.asset_id AS candidate,
           len(list_intersect(s.tokens, d.tokens)) / greatest(len(list_distinct(s.tokens || d.tokens)), 1) AS score
    FROM unmapped s JOIN unmapped d USING (workspace_id) WHERE s.side = 'source' AND d.side = 'destination'
)
SELECT workspace_id, old_id, first(candidate ORDER BY score DESC, candidate) AS new_id, max(score) AS similarity,
       count(*) AS candidates
FROM compared WHERE score >= 0.5 GROUP BY ALL
