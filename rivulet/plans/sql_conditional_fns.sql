WITH ev AS (SELECT DISTINCT seq, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
j AS (SELECT seq, payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj FROM ev),
f AS (SELECT seq,
             CASE WHEN obj AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                  THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount,
             CASE WHEN obj AND json_type(payload, '$.k') IN ('UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.k' AS BIGINT) END AS k,
             CASE WHEN obj AND json_type(payload, '$.state') = 'VARCHAR' THEN payload ->> '$.state' END AS state,
             CASE WHEN obj AND json_type(payload, '$.amount') = 'VARCHAR' THEN payload ->> '$.amount' END AS amount_text
      FROM j)
SELECT seq,
       CASE WHEN amount > 50 THEN 'hi' WHEN amount IS NOT NULL THEN 'lo' ELSE 'none' END AS band,
       coalesce(nullif(k, 0), -1) AS k_or_default,
       coalesce(state, 'unknown') AS state_or_unknown,
       CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount_text_num
FROM f
