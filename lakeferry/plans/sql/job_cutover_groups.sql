-- Everything that each job is connected to, through calls and through clusters.
WITH RECURSIVE links AS (
    SELECT workspace_id, 'job ' || job_id AS a, 'job ' || job_ref AS b
    FROM source_tasks t SEMI JOIN source_jobs j ON j.workspace_id = t.workspace_id AND j.job_id = t.job_ref
    UNION SELECT workspace_id, 'job ' || job_id, 'cluster ' || cluster_ref FROM source_tasks WHERE cluster_ref <> ''
), both_ways AS (
    FROM links UNION SELECT workspace_id, b, a FROM links
), connected AS (
    SELECT workspace_id, job_id, 'job ' || job_id AS a FROM source_jobs
    UNION SELECT workspace_id, job_id, b FROM connected JOIN both_ways USING (workspace_id, a)
)
SELECT workspace_id, job_id, min(a[5:]) AS group_id, count(*) AS group_size
FROM connected WHERE a LIKE 'job %' GROUP BY ALL
