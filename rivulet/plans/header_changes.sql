WITH ev AS (SELECT DISTINCT ON (seq) seq, inbound_properties AS i, outbound_properties AS o FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
x AS (SELECT seq, o, unnest(i) AS p, generate_subscripts(i, 1) AS pos FROM ev),
f AS (SELECT seq, pos, p.key AS key, p.value AS inbound_value, list_filter(o, lambda q: q.key = p.key) AS hits
      FROM x WHERE p IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY seq, key ORDER BY pos) AS k FROM f)
SELECT seq, key, inbound_value, hits[1].value AS outbound_value
FROM r WHERE k = 1 AND len(hits) > 0 AND inbound_value IS DISTINCT FROM hits[1].value
