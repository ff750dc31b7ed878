-- Each start-up script looked up on both sides.
WITH entries AS (
    SELECT workspace_id, asset_id AS cluster_id, doc -> '$.init_scripts[*]' AS listed, unnest(listed) AS entry,
           generate_subscripts(listed, 1) AS place
    FROM parsed_definitions WHERE side = 'source' AND kind = 'cluster'
), scripts AS (
    SELECT workspace_id, cluster_id, (place - 1)::INT AS position,
           ([name FOR name IN ['workspace', 'dbfs', 'abfss', 'volumes']
             IF json_type(entry, '$.' || name || '.destination') = 'VARCHAR'])[1] AS store,
           json_extract_string(entry, '$.' || store || '.destination') AS script
    FROM entries
)
SELECT i.*, CASE WHEN store IN ('abfss', 'volumes') THEN 'shared' WHEN s.file_text IS NULL THEN 'broken_at_source'
                 WHEN d.file_text IS NULL THEN 'missing' WHEN s.file_text = d.file_text THEN 'ok'
                 ELSE 'different' END AS status
FROM scripts i
LEFT JOIN workspace_files s
  ON s.workspace_id = i.workspace_id AND s.side = 'source' AND s.file_path = regexp_replace(script, '^dbfs:', '/dbfs')
LEFT JOIN workspace_files d ON d.workspace_id = i.workspace_id AND d.side = 'destination' AND d.file_path = s.file_path
WHERE store IS NOT NULL
