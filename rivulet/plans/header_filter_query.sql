WITH ev AS (SELECT DISTINCT ON (seq) seq, sent_at, root_id, inbound_properties AS i FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log WHERE stream = 'orders')
SELECT seq, sent_at, root_id FROM ev WHERE list_filter(i, lambda p: p.key = 'foo')[1].value = '7781'
