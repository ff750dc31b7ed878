-- Each copy log line once, with the parts of a transfer.
SELECT *, regexp_extract(message, '(?s)^(COPIED|FAILED) bytes=([0-9]{1,15}) ms=([0-9]{1,15}) path=(.*)',
                         ['outcome', 'bytes', 'millis', 'path']) AS found,
       nullif(found['outcome'], '') AS outcome, try_cast(found['bytes'] AS BIGINT) AS bytes,
       try_cast(found['millis'] AS BIGINT) AS millis, found['path'] AS object_path
FROM (SELECT DISTINCT * FROM copy_logs)
