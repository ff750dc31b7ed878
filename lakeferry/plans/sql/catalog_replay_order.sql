-- Waves from the full closure of reads: the longest chain below each object that reaches no cycle.
WITH RECURSIVE objects AS (
    SELECT * FROM catalog_objects WHERE side = 'source' AND object_type IN ('MANAGED', 'EXTERNAL', 'VIEW', 'FUNCTION')
), named AS (
    SELECT DISTINCT workspace_id, full_name, unnest(depends_on) AS target FROM objects
), edges AS (
    SELECT * FROM named n SEMI JOIN objects o ON o.workspace_id = n.workspace_id AND o.full_name = n.target
), closure AS (
    FROM edges
    UNION SELECT c.workspace_id, c.full_name, e.target
          FROM closure c JOIN edges e ON e.workspace_id = c.workspace_id AND e.full_name = c.target
), cyclic AS (
    SELECT workspace_id, full_name
    FROM closure SEMI JOIN (FROM closure WHERE full_name = target) USING (workspace_id, target)
), chains AS (
    SELECT workspace_id, full_name, 0 AS steps FROM objects ANTI JOIN cyclic USING (workspace_id, full_name)
    UNION SELECT e.workspace_id, e.full_name, steps + 1
          FROM chains c JOIN (FROM edges ANTI JOIN cyclic USING (workspace_id, full_name)) e
            ON e.workspace_id = c.workspace_id AND e.target = c.full_name
)
SELECT workspace_id, full_name, coalesce(known, 0)::INT AS needs,
       (coalesce(names, 0) - coalesce(known, 0))::INT AS dangling, wave, IF(wave IS NULL, 'cyclic', 'ordered') AS status
FROM objects
NATURAL LEFT JOIN (SELECT workspace_id, full_name, count(*) AS known FROM edges GROUP BY ALL)
NATURAL LEFT JOIN (SELECT workspace_id, full_name, count(target) AS names FROM named GROUP BY ALL)
NATURAL LEFT JOIN (SELECT workspace_id, full_name, max(steps) AS wave FROM chains GROUP BY ALL)
