WITH ev AS (SELECT DISTINCT seq, stream, root_id, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
m AS (SELECT *, max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS watermark,
             (epoch_us(sent_at) // 1000 - (epoch_us(sent_at) // 1000) % 15000) AS ws
      FROM ev),
k AS (SELECT * FROM m
      WHERE stream IN ('orders', 'payments') AND NOT coalesce(make_timestamp((ws + 15000) * 1000) <= watermark, false)
        AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.state') = 'VARCHAR'
                     AND payload ->> '$.state' = 'NY' END, false))
SELECT seq, stream, make_timestamp(ws * 1000) AS window_start,
       CAST(row_number() OVER (PARTITION BY stream, ws ORDER BY sent_at, seq) - 1 AS INTEGER) AS pos, root_id
FROM k
