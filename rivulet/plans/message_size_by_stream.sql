WITH ev AS (SELECT DISTINCT ON (seq) * FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
s AS (SELECT stream, coalesce(octet_length(encode(payload)), 0) AS pb,
             coalesce(list_sum(list_transform(inbound_attachments, lambda a: coalesce(octet_length(a.data), 0))), 0)
             + coalesce(list_sum(list_transform(outbound_attachments, lambda a: coalesce(octet_length(a.data), 0))), 0) AS ab
      FROM ev)
SELECT stream, count(*) AS events, sum(pb) AS total_payload_bytes, max(pb) AS max_payload_bytes,
       sum(ab) AS total_attach_bytes, count(*) FILTER (WHERE pb > 4096) AS big_messages
FROM s GROUP BY stream
