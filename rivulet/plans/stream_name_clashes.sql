WITH ev AS (SELECT DISTINCT seq, stream FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
c AS (SELECT stream, count(*) AS events FROM ev GROUP BY stream)
SELECT lower(trim(stream, ' ')) AS normalized, list_sort(list(stream)) AS names, sum(events) AS events
FROM c GROUP BY 1 HAVING count(*) >= 2
