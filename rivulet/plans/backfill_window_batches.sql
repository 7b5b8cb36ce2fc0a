WITH ev AS (SELECT DISTINCT seq, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
w AS (SELECT *, (epoch_us(sent_at) // 3600000000) * 3600000000 AS ws FROM ev)
SELECT stream, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       list(seq ORDER BY sent_at, seq) AS seqs, count(*) AS n, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM w GROUP BY stream, ws
