-- Definitions with their document, null unless it is a JSON object, and a job's settings.
SELECT *, IF(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc,
       IF(json_type(doc, '$.settings') = 'OBJECT', doc -> '$.settings', doc) AS settings
FROM asset_definitions
