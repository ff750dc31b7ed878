-- The destination listing after copying whatever is not proven equal.
WITH decided AS (
    SELECT * REPLACE (
        CASE WHEN d_time IS NULL THEN 'inserted' WHEN s_time IS NULL THEN 'kept'
             WHEN s_md5 = d_md5 AND coalesce(s_bytes = d_bytes, true) THEN 'unchanged'
             WHEN s_md5 IS NULL OR d_md5 IS NULL THEN 'recopied' ELSE 'replaced' END AS action)
    FROM paired_objects
)
SELECT workspace_id, container, object_path, action, IF(action IN ('kept', 'unchanged'), d_bytes, s_bytes) AS bytes,
       IF(action IN ('kept', 'unchanged'), d_md5, s_md5) AS content_md5
FROM decided
