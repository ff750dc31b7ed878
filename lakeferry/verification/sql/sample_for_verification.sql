-- The first hundredth of each container's copied objects in hash order.
SELECT workspace_id, container, object_path,
       row_number() OVER (PARTITION BY workspace_id, container ORDER BY md5('audit-1:' || object_path), object_path)
       AS draw_no,
       count(*) OVER (PARTITION BY workspace_id, container) AS population, s_md5 AS source_md5, d_md5 AS destination_md5
FROM paired_objects WHERE s_time IS NOT NULL AND d_time IS NOT NULL
QUALIFY draw_no <= (population + 99) // 100
