WITH ev AS (SELECT DISTINCT seq, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
b AS (SELECT stream, (epoch_us(sent_at) // 15000000) * 15000000 AS ws, count(*) AS size FROM ev GROUP BY ALL)
SELECT stream, count(*) AS batches, min(size) AS smallest, max(size) AS largest, sum(size) / count(*) AS mean,
       make_timestamp(arg_min(ws, (-size, ws))) AS busiest_start
FROM b GROUP BY stream
