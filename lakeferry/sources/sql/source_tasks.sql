-- The direct tasks of source jobs, with what they refer to.
SELECT workspace_id, job_id, (place - 1)::INT AS task_position, t -> '$.depends_on[*]' AS depends_on,
       IF(json_type(t, '$.task_key') = 'VARCHAR', t ->> '$.task_key', NULL) AS task_key,
       IF(json_type(t, '$.run_if') = 'VARCHAR', t ->> '$.run_if', NULL) AS run_if,
       IF(json_type(t, '$.existing_cluster_id') = 'VARCHAR', t ->> '$.existing_cluster_id', NULL) AS cluster_ref,
       IF(json_type(t, '$.run_job_task.job_id') LIKE '%BIGINT', t ->> '$.run_job_task.job_id', NULL) AS job_ref,
       IF(json_type(t, '$.pipeline_task.pipeline_id') = 'VARCHAR',
          t ->> '$.pipeline_task.pipeline_id', NULL) AS flow_ref,
       IF(json_type(t, '$.sql_task.warehouse_id') = 'VARCHAR', t ->> '$.sql_task.warehouse_id', NULL) AS warehouse_ref,
       IF(json_type(t, '$.notebook_task.notebook_path') = 'VARCHAR',
          t ->> '$.notebook_task.notebook_path', NULL) AS notebook_ref
FROM (SELECT *, unnest(tasks) AS t, generate_subscripts(tasks, 1) AS place FROM source_jobs)
