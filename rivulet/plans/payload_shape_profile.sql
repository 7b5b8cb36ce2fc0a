WITH ev AS (SELECT DISTINCT seq, stream, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
k AS (SELECT stream,
             CASE WHEN payload IS NULL THEN 'missing'
                  WHEN NOT json_valid(payload) THEN 'invalid'
                  ELSE CASE json_type(payload) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                       WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       ELSE 'number' END END AS kind
      FROM ev)
SELECT stream, kind, count(*) AS events FROM k GROUP BY ALL
