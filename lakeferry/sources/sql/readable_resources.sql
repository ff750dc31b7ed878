-- Cloud resources whose body is a JSON object.
SELECT workspace_id, side, kind, resource_name, try_cast(body AS JSON) AS doc
FROM cloud_resources WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
