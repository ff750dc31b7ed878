-- Source storage per container, per workspace and in total.
SELECT CASE grouping(workspace_id, container) WHEN 0 THEN 'container' WHEN 1 THEN 'workspace' ELSE 'total' END AS grain,
       workspace_id, container, count(*) AS objects, count(*) - count(s_bytes) AS unknown_sizes,
       coalesce(sum(s_bytes), 0)::BIGINT AS total_bytes, total_bytes >> 20 AS size_mb, total_bytes >> 30 AS size_gb
FROM paired_objects WHERE s_time IS NOT NULL
GROUP BY ROLLUP (workspace_id, container)
