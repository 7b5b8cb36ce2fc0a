SELECT seq, any_value(stream) AS stream, count(*) AS copies FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log GROUP BY seq HAVING count(*) >= 2
