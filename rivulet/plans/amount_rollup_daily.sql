WITH ev AS (SELECT DISTINCT seq, stream, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
f AS (
  SELECT stream, CAST(sent_at AS DATE) AS day,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount
  FROM ev)
SELECT stream, day, count(*) AS n, sum(amount) AS total, sum(amount) / count(*) AS mean, min(amount) AS low,
       max(amount) AS high
FROM f WHERE amount IS NOT NULL GROUP BY ALL
