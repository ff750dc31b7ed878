-- The newest source row of each object where it is newer than the destination's last entry.
WITH starting AS (
    FROM storage_objects WHERE side = 'destination'
    QUALIFY row_number() OVER (PARTITION BY workspace_id, container, object_path ORDER BY entry_id DESC) = 1
), newest AS (
    FROM storage_objects WHERE side = 'source'
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, container, object_path ORDER BY modified_at DESC, entry_id DESC) = 1
)
SELECT workspace_id, container, object_path, standing.side AS origin, standing.entry_id, standing.bytes,
       standing.modified_at, standing.content_md5
FROM (
    SELECT workspace_id, container, object_path, IF(d.side IS NULL OR s.modified_at > d.modified_at, s, d) AS standing
    FROM newest s FULL JOIN starting d USING (workspace_id, container, object_path)
)
