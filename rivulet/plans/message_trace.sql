WITH ev AS (SELECT DISTINCT seq, root_id, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT root_id, list_sort(list(DISTINCT stream)) AS streams, count(*) AS events, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent
FROM ev GROUP BY root_id HAVING count(DISTINCT stream) >= 2
