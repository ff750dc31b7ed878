-- The task settings that cleaning removes.
WITH dependencies AS (
    SELECT *, unnest(depends_on) AS d, generate_subscripts(depends_on, 1) AS place FROM source_tasks
), removed AS (
    SELECT workspace_id, job_id, task_position, 'existing_cluster_id' AS field, -1 AS dependency_position, task_key,
           cluster_ref AS old_value
    FROM source_tasks
    UNION ALL SELECT workspace_id, job_id, task_position, 'run_if', -1, task_key, run_if FROM source_tasks
    UNION ALL SELECT workspace_id, job_id, task_position, 'outcome', (place - 1)::INT, task_key, d ->> '$.outcome'
              FROM dependencies WHERE json_type(d, '$.outcome') = 'VARCHAR'
)
SELECT *, field <> 'run_if' OR old_value <> 'ALL_SUCCESS' AS changes_meaning FROM removed WHERE old_value IS NOT NULL
