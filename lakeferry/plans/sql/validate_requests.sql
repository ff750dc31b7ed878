-- The missing parameters of each request.
WITH checked AS (
    SELECT workspace_id,
           [name FOR name IN [
               IF(src_subscription <> '', NULL, 'src_subscription'), IF(src_group <> '', NULL, 'src_group'),
               IF(src_workspace <> '', NULL, 'src_workspace'), IF(src_profile <> '', NULL, 'src_profile'),
               IF(dst_subscription <> '', NULL, 'dst_subscription'), IF(dst_group <> '', NULL, 'dst_group'),
               IF(dst_workspace <> '', NULL, 'dst_workspace'), IF(dst_profile <> '', NULL, 'dst_profile')
           ] IF name IS NOT NULL] AS errors,
           [name FOR name IN [
               IF(sync_storage AND coalesce(src_account, '') = '', 'src_account', NULL),
               IF(sync_storage AND coalesce(dst_account, '') = '', 'dst_account', NULL),
               IF(secret_values <> '' AND json_type(try_cast(secret_values AS JSON)) IS DISTINCT FROM 'OBJECT',
                  'secret_values', NULL)
           ] IF name IS NOT NULL] AS warnings
    FROM migration_requests
)
SELECT workspace_id, len(errors) = 0 AS accepted, errors, warnings FROM checked
