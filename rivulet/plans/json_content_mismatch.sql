WITH r AS (SELECT DISTINCT request_id, path, content_type, body FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests),
d AS (SELECT *, try(decode(body)) AS text FROM r
      WHERE lower(trim(split_part(content_type, ';', 1), ' ')) = 'application/json'),
x AS (SELECT request_id, path, content_type,
             CASE WHEN body IS NULL THEN 'null_body'
                  WHEN octet_length(body) = 0 THEN 'empty_body'
                  WHEN text IS NULL THEN 'invalid_utf8'
                  WHEN NOT json_valid(text) THEN 'not_json' END AS reason
      FROM d)
SELECT * FROM x WHERE reason IS NOT NULL
