SELECT stream, count(DISTINCT seq) AS events, count(*) AS log_rows, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent, count(DISTINCT root_id) AS distinct_roots
FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log GROUP BY stream
