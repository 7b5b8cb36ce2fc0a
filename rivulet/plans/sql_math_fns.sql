WITH ev AS (SELECT DISTINCT seq, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
f AS (SELECT seq,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                  THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.k') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(payload ->> '$.k' AS BIGINT) END AS k
      FROM ev)
SELECT seq, amount, CAST(floor(amount) AS BIGINT) AS amount_floor, abs(amount) AS amount_abs, amount * amount AS amount_sq,
       k, k % 7 AS k_mod_7, k / 2 AS k_half
FROM f
