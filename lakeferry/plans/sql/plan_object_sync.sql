-- What an incremental sync does with each object.
SELECT workspace_id, container, object_path, action, s_time AS source_modified, d_time AS destination_modified,
       IF(pending, coalesce(s_bytes, 0), 0) AS copy_bytes, action = 'skip' AND differs AS silent_drift
FROM paired_objects
