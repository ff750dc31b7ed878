-- The last entry of every object on each side (s_ and d_), and what an incremental sync does with it.
WITH latest AS (
    SELECT * FROM storage_objects
    QUALIFY row_number() OVER (PARTITION BY workspace_id, side, container, object_path ORDER BY entry_id DESC) = 1
)
SELECT workspace_id, container, object_path,
       s.bytes AS s_bytes, s.modified_at AS s_time, s.content_md5 AS s_md5,
       d.bytes AS d_bytes, d.modified_at AS d_time, d.content_md5 AS d_md5,
       CASE WHEN d_time IS NULL THEN 'copy_new' WHEN s_time IS NULL THEN 'keep_extra'
            WHEN s_time > d_time THEN 'copy_newer' ELSE 'skip' END AS action,
       action IN ('copy_new', 'copy_newer') AS pending,
       coalesce(s_bytes <> d_bytes, false) OR coalesce(s_md5 <> d_md5, false) AS differs
FROM (SELECT * FROM latest WHERE side = 'source') s
FULL JOIN (SELECT * FROM latest WHERE side = 'destination') d USING (workspace_id, container, object_path)
