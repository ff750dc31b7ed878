-- The first column of each name in tables that both sides describe.
WITH described AS (
    FROM catalog_objects
    WHERE side IN ('source', 'destination') AND object_type IN ('MANAGED', 'EXTERNAL') AND column_list IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY workspace_id, full_name) = 2
), entries AS (
    SELECT workspace_id, full_name, side, lower(entry.col_name) AS column_name, lower(entry.col_type) AS type,
           entry.is_nullable, (place - 1)::INT AS position
    FROM (SELECT *, unnest(column_list) AS entry, generate_subscripts(column_list, 1) AS place FROM described)
    WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, full_name, side, column_name ORDER BY place) = 1
)
SELECT workspace_id, full_name, column_name,
       CASE WHEN d.side IS NULL THEN 'missing' WHEN s.side IS NULL THEN 'extra'
            WHEN s.type IS DISTINCT FROM d.type THEN 'type'
            WHEN s.is_nullable IS DISTINCT FROM d.is_nullable THEN 'nullability'
            WHEN s.position <> d.position THEN 'position' END AS change,
       s.type AS source_type, d.type AS destination_type, s.position AS source_position,
       d.position AS destination_position
FROM (FROM entries WHERE side = 'source') s
FULL JOIN (FROM entries WHERE side = 'destination') d USING (workspace_id, full_name, column_name)
WHERE change IS NOT NULL
