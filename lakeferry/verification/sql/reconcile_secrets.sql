-- The sets of keys in each scope on both sides.
WITH scopes AS (
    SELECT workspace_id, side, IF(kind = 'scopes', item, scope_name) AS name,
           coalesce(list(DISTINCT item) FILTER (kind = 'secrets'), []) AS listed
    FROM listed_items WHERE kind <> 'jobs' AND name IS NOT NULL GROUP BY ALL
)
SELECT workspace_id, name AS scope_name, coalesce(len(s.listed), 0) AS source_keys,
       coalesce(len(d.listed), 0) AS destination_keys,
       source_keys - coalesce(len(list_intersect(s.listed, d.listed)), 0) AS missing_keys,
       destination_keys - (source_keys - missing_keys) AS extra_keys,
       CASE WHEN d.side IS NULL THEN 'missing' WHEN s.side IS NULL THEN 'extra' WHEN missing_keys > 0 THEN 'incomplete'
            WHEN NOT EXISTS (FROM listing_arrays l WHERE l.workspace_id = s.workspace_id AND l.scope_name = s.name
                             AND l.side = 'source' AND l.kind = 'secrets' AND body_type IN ('ARRAY', 'OBJECT'))
            THEN 'unverified' ELSE 'complete' END AS status
FROM (FROM scopes WHERE side = 'source') s
FULL JOIN (FROM scopes WHERE side = 'destination') d USING (workspace_id, name)
