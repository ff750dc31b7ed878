-- The readers of every object under a mount, by a search that keeps the first (shortest) way to each.
WITH RECURSIVE objects AS (FROM catalog_objects WHERE side = 'source'),
readers AS (SELECT workspace_id, full_name, unnest(depends_on) AS target FROM objects),
broken(workspace_id, full_name, root, distance) USING KEY (workspace_id, full_name, root) AS (
    SELECT workspace_id, full_name, full_name, 0 FROM objects
    WHERE starts_with(storage_url, '/mnt/') OR starts_with(storage_url, 'dbfs:/mnt/')
    UNION ALL
    SELECT DISTINCT b.workspace_id, r.full_name, b.root, b.distance + 1
    FROM broken b JOIN readers r ON r.workspace_id = b.workspace_id AND r.target = b.full_name
    ANTI JOIN recurring.broken seen
      ON seen.workspace_id = b.workspace_id AND seen.full_name = r.full_name AND seen.root = b.root
)
SELECT workspace_id, full_name, object_type, count(*) AS roots, min(b.distance) AS distance,
       first(root ORDER BY b.distance, root) AS nearest_root
FROM broken b JOIN objects USING (workspace_id, full_name) GROUP BY ALL
