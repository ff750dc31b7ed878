-- What each principal loses and keeps on each object of a frozen source.
WITH held AS (
    SELECT workspace_id, lower(principal) AS principal, object_type, full_name, list(DISTINCT privilege) AS granted
    FROM access_grants JOIN migration_requests USING (workspace_id)
    WHERE side = 'source' AND principal IS NOT NULL AND freeze_at IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (granted),
       list_sort([p FOR p IN granted IF p NOT IN ('SELECT', 'USE CATALOG', 'USE SCHEMA', 'EXECUTE')]) AS revoked,
       list_sort(list_intersect([IF(p = 'ALL PRIVILEGES', 'SELECT', p) FOR p IN granted],
                                ['SELECT', 'USE CATALOG', 'USE SCHEMA', 'EXECUTE'])) AS remaining
FROM held WHERE len(revoked) > 0
