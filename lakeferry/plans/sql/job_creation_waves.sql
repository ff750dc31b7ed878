-- Waves from the full closure of calls: the longest chain below each job that reaches no cycle.
WITH RECURSIVE named AS (
    SELECT DISTINCT workspace_id, job_id, job_ref AS target FROM source_tasks
), edges AS (
    SELECT * FROM named n SEMI JOIN source_jobs j ON j.workspace_id = n.workspace_id AND j.job_id = n.target
), closure AS (
    FROM edges
    UNION SELECT c.workspace_id, c.job_id, e.target
          FROM closure c JOIN edges e ON e.workspace_id = c.workspace_id AND e.job_id = c.target
), cyclic AS (
    SELECT workspace_id, job_id, IF(bool_or(job_id = target), 'on_cycle', 'blocked') AS trouble
    FROM closure SEMI JOIN (FROM closure WHERE job_id = target) USING (workspace_id, target) GROUP BY ALL
), chains AS (
    SELECT workspace_id, job_id, 0 AS steps FROM source_jobs ANTI JOIN cyclic USING (workspace_id, job_id)
    UNION SELECT e.workspace_id, e.job_id, steps + 1
          FROM chains c JOIN (FROM edges ANTI JOIN cyclic USING (workspace_id, job_id)) e
            ON e.workspace_id = c.workspace_id AND e.target = c.job_id
)
SELECT workspace_id, job_id, coalesce(known, 0)::INT AS calls,
       (coalesce(names, 0) - coalesce(known, 0))::INT AS dangling, wave, coalesce(trouble, 'ordered') AS status
FROM source_jobs
NATURAL LEFT JOIN cyclic
NATURAL LEFT JOIN (SELECT workspace_id, job_id, count(*) AS known FROM edges GROUP BY ALL)
NATURAL LEFT JOIN (SELECT workspace_id, job_id, count(target) AS names FROM named GROUP BY ALL)
NATURAL LEFT JOIN (SELECT workspace_id, job_id, max(steps) AS wave FROM chains GROUP BY ALL)
