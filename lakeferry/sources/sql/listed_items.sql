-- The named elements of scope, secret and job listings.
WITH unnested AS (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place,
           CASE kind WHEN 'scopes' THEN '$.name' WHEN 'secrets' THEN '$.key' ELSE '$.job_id' END AS field
    FROM listing_arrays WHERE kind IN ('scopes', 'secrets', 'jobs')
)
SELECT listing_id, (place - 1)::INT AS position, workspace_id, side, kind, scope_name,
       CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$'
            WHEN IF(kind = 'jobs', json_type(element, field) LIKE '%BIGINT', json_type(element, field) = 'VARCHAR')
            THEN json_extract_string(element, field) END AS item,
       body_type = 'OBJECT' AS wrapped, json_type(element) = 'OBJECT' AS is_record
FROM unnested WHERE item <> ''
