WITH ev AS (SELECT DISTINCT ON (seq) seq, inbound_properties AS i, outbound_properties AS o FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT seq,
       list_filter(i, lambda p: p.key = 'foo')[1].value AS foo_in,
       list_filter(o, lambda p: p.key = 'foo')[1].value AS foo_out,
       list_filter(i, lambda p: p.key = 'region')[1].value AS region,
       CAST(len(i) AS INTEGER) AS n_in
FROM ev
