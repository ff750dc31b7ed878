-- Jobs that were only listed, only fetched, or fetched unreadably.
WITH listed AS (
    SELECT workspace_id, side, item AS job_id, count(*) AS times
    FROM listed_items WHERE kind = 'jobs' AND is_record GROUP BY ALL
), fetched AS (
    SELECT workspace_id, side, asset_id AS job_id, doc IS NOT NULL AS readable
    FROM parsed_definitions WHERE kind = 'job'
)
SELECT workspace_id, side, job_id,
       CASE WHEN readable IS NULL THEN 'not_fetched' WHEN times IS NULL THEN 'not_listed'
            ELSE 'unreadable' END AS problem,
       coalesce(times, 0) AS times_listed
FROM listed FULL JOIN fetched USING (workspace_id, side, job_id)
WHERE times IS NULL OR readable IS NOT TRUE
