-- Missing objects paired with every destination object of the same content.
SELECT m.workspace_id, m.container, m.object_path, m.s_bytes AS bytes, count(*) AS twins,
       first(t.container ORDER BY t.container, t.object_path) AS from_container,
       first(t.object_path ORDER BY t.container, t.object_path) AS from_path
FROM paired_objects m
JOIN paired_objects t ON t.workspace_id = m.workspace_id AND t.d_md5 = m.s_md5 AND t.d_bytes = m.s_bytes
WHERE m.action = 'copy_new' AND m.s_bytes > 0 GROUP BY ALL
