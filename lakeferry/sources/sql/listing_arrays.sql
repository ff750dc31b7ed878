-- Each list answer with the JSON type of its body and the elements of its array, if any.
SELECT *, try_cast(body AS JSON) AS doc, json_type(doc) AS body_type,
       json_extract(IF(body_type = 'OBJECT', json_extract(doc, '/' || kind), doc), '$[*]') AS elements
FROM api_listings
