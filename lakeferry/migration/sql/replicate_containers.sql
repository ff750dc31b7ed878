-- Each source container under its lake's new name.
WITH wanted AS (
    SELECT DISTINCT workspace_id, account, trim(unnest(containers), ' ') AS container, new_name AS new_account
    FROM renamed_lakes
)
SELECT w.*, CASE WHEN d.account IS NULL THEN 'no_account'
                 WHEN list_contains([trim(name, ' ') FOR name IN d.containers], container) THEN 'exists'
                 ELSE 'create' END AS action
FROM wanted w
LEFT JOIN storage_records d ON d.workspace_id = w.workspace_id AND d.side = 'destination' AND d.account = new_account
WHERE container <> ''
