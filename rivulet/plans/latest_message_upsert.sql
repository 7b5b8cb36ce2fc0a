WITH ev AS (SELECT DISTINCT seq, stream, root_id, sent_at, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
r AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY sent_at DESC, seq DESC) AS k FROM ev)
SELECT stream, seq, root_id, sent_at, payload FROM r WHERE k = 1
