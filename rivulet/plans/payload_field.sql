WITH ev AS (SELECT DISTINCT seq, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
j AS (SELECT seq, payload, CASE WHEN json_valid(payload) THEN json_type(payload) END AS t FROM ev)
SELECT seq,
       CASE WHEN payload IS NULL THEN NULL WHEN t IS NULL THEN 'invalid'
            ELSE CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.state') = 'VARCHAR' THEN payload ->> '$.state' END AS state,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
            THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.k') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.k' AS BIGINT) END AS k,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.currency') = 'VARCHAR' THEN payload ->> '$.currency' END AS currency
FROM j
