-- Every source object counted in each folder above it.
WITH placed AS (
    SELECT *, string_split(object_path, '/') AS segments, unnest(range(len(segments))) AS depth
    FROM paired_objects WHERE s_time IS NOT NULL
)
SELECT workspace_id, container, IF(depth = 0, '', array_to_string(segments[1:depth], '/') || '/') AS folder,
       depth::INT AS depth, count(*) AS objects, coalesce(sum(s_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (pending) AS pending_objects,
       coalesce(sum(s_bytes) FILTER (pending), 0)::BIGINT AS pending_bytes, max(s_time) AS last_modified
FROM placed GROUP BY ALL
