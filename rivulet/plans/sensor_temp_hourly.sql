WITH ev AS (SELECT DISTINCT seq, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
f AS (
  SELECT date_trunc('hour', sent_at) AS hour_start,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.device') = 'VARCHAR'
              THEN payload ->> '$.device' END AS device,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.temp_c') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(payload ->> '$.temp_c' AS DOUBLE) END AS temp_c
  FROM ev)
SELECT device, hour_start, count(*) AS n, avg(temp_c) AS mean, min(temp_c) AS low, max(temp_c) AS high
FROM f WHERE device IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
