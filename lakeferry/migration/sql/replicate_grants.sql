-- Grants by the sides that have them, and whether a missing one can be issued.
WITH paired AS (
    SELECT workspace_id, lower(principal) AS principal, privilege, object_type, full_name,
           bool_or(side = 'source') AS at_source, bool_or(side = 'destination') AS at_destination
    FROM access_grants WHERE side IN ('source', 'destination') GROUP BY ALL
), decided AS (
    SELECT * EXCLUDE (at_source, at_destination),
           CASE WHEN at_source AND at_destination THEN 'same' WHEN at_destination THEN 'extra'
                WHEN NOT EXISTS (FROM workspace_identities i WHERE i.workspace_id = g.workspace_id
                                 AND side = 'destination' AND lower(i.principal) = g.principal) THEN 'no_principal'
                WHEN NOT EXISTS (FROM catalog_objects o WHERE o.workspace_id = g.workspace_id
                                 AND side = 'destination' AND o.full_name = g.full_name) THEN 'no_object'
                ELSE 'grant' END AS action
    FROM paired g
)
SELECT *, IF(action = 'grant',
             'GRANT ' || privilege || ' ON ' || object_type || ' ' || full_name
             || ' TO `' || replace(principal, '`', '``') || '`', NULL) AS statement
FROM decided
