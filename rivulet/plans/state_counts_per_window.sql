WITH ev AS (SELECT DISTINCT seq, stream, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
f AS (
  SELECT stream, make_timestamp((epoch_us(sent_at) // 3600000000) * 3600000000) AS window_start,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.state') = 'VARCHAR'
              THEN payload ->> '$.state' END AS state
  FROM ev)
SELECT stream, window_start, state, count(*) AS events FROM f GROUP BY ALL
