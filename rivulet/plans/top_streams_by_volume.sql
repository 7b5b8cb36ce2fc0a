WITH ev AS (SELECT DISTINCT seq, stream FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
c AS (SELECT stream, count(*) AS events FROM ev GROUP BY stream)
SELECT CAST(row_number() OVER (ORDER BY events DESC, stream) AS INTEGER) AS rank, stream, events,
       events / sum(events) OVER () AS share
FROM c ORDER BY rank LIMIT 5
