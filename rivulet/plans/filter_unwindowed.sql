WITH ev AS (SELECT DISTINCT seq, stream, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log WHERE stream IN ('orders', 'refunds')),
f AS (SELECT seq, stream, sent_at,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                  THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount
      FROM ev)
SELECT * FROM f WHERE amount > 50
