WITH ev AS (SELECT DISTINCT seq, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
m AS (SELECT *, max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS watermark,
             make_timestamp((epoch_us(sent_at) // 1000 - (epoch_us(sent_at) // 1000) % 15000 + 15000) * 1000) AS window_end
      FROM ev)
SELECT seq, stream, sent_at, window_end, watermark FROM m WHERE window_end <= watermark
