-- The notebooks that each job needs through any chain of includes.
WITH RECURSIVE notebooks AS (
    SELECT *, regexp_replace(file_path, '\.[^.]*$', '') AS name
    FROM workspace_files WHERE regexp_matches(lower(file_path), '\.(py|sql|scala|r)$')
), includes AS (
    SELECT workspace_id, name, trim(line[6:], ' ') AS included
    FROM (SELECT *, unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line FROM notebooks WHERE side = 'source')
    WHERE starts_with(line, '%run ') AND included <> ''
), needs AS (
    SELECT workspace_id, job_id, notebook_ref AS name FROM source_tasks WHERE notebook_ref <> ''
    UNION SELECT workspace_id, job_id, included FROM needs JOIN includes USING (workspace_id, name)
), present AS (
    SELECT workspace_id, name, bool_or(side = 'source') AS at_source, bool_or(side = 'destination') AS at_destination
    FROM notebooks GROUP BY ALL
)
SELECT workspace_id, job_id, count(name) AS needed, count(name) FILTER (at_source IS NOT TRUE) AS broken,
       coalesce(list(name ORDER BY name) FILTER (at_source AND NOT at_destination), []) AS missing
FROM source_jobs LEFT JOIN needs USING (workspace_id, job_id) LEFT JOIN present USING (workspace_id, name)
GROUP BY ALL
