-- Each object's verdict, counted per container.
WITH judged AS (
    SELECT *, CASE WHEN d_time IS NULL THEN 'missing' WHEN s_time IS NULL THEN 'extra' WHEN differs THEN 'mismatched'
                   WHEN s_md5 = d_md5 THEN 'verified' ELSE 'unverified' END AS verdict
    FROM paired_objects
)
SELECT workspace_id, container, count(s_time) AS source_objects, count(d_time) AS destination_objects,
       coalesce(sum(s_bytes), 0)::BIGINT AS source_bytes, coalesce(sum(d_bytes), 0)::BIGINT AS destination_bytes,
       count(*) FILTER (verdict = 'missing') AS missing, count(*) FILTER (verdict = 'extra') AS extra,
       count(*) FILTER (verdict = 'mismatched') AS mismatched, count(*) FILTER (verdict = 'verified') AS verified,
       count(*) FILTER (verdict = 'unverified') AS unverified,
       CASE WHEN missing + mismatched > 0 THEN 'FAIL' WHEN unverified > 0 THEN 'UNVERIFIED' ELSE 'PASS' END AS status
FROM judged GROUP BY workspace_id, container
