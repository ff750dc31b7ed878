-- New account names and how many other accounts would get the same.
SELECT workspace_id, account, account_index, new_name, safe_name,
       count(*) OVER (PARTITION BY new_name) - 1 AS collisions,
       count(*) OVER (PARTITION BY safe_name) - 1 AS safe_collisions
FROM renamed_lakes
