WITH ev AS (SELECT DISTINCT ON (seq) seq, inbound_properties AS i FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log WHERE stream = 'orders')
SELECT seq, list_filter(i, lambda p: p.key = 'foo')[1].value AS foo FROM ev
