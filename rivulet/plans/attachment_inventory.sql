WITH ev AS (SELECT DISTINCT ON (seq) seq, stream, inbound_attachments AS i, outbound_attachments AS o FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
a AS (SELECT stream, 'inbound' AS direction, unnest(i) AS x FROM ev
      UNION ALL
      SELECT stream, 'outbound' AS direction, unnest(o) AS x FROM ev)
SELECT stream, direction, x.content_type AS content_type, count(*) AS attachments,
       coalesce(sum(octet_length(x.data)), 0) AS total_bytes,
       count(*) FILTER (WHERE coalesce(octet_length(x.data), 0) = 0) AS empty
FROM a WHERE x IS NOT NULL GROUP BY ALL
