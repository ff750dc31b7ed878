-- Pending objects in one sequence, cut into batches of 2^33 bytes.
SELECT workspace_id, container, object_path, row_number() OVER sequence - 1 AS item_no, bytes,
       (sum(bytes) OVER sequence - bytes)::BIGINT AS offset_bytes, offset_bytes >> 33 AS batch_no
FROM (SELECT *, IF(s_bytes > 0, s_bytes, 0) AS bytes FROM paired_objects WHERE pending)
WINDOW sequence AS (ORDER BY workspace_id, container, object_path)
