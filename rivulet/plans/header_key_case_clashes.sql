WITH ev AS (SELECT DISTINCT ON (seq) seq, stream, inbound_properties AS i FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
k AS (SELECT DISTINCT seq, stream, unnest(i).key AS key FROM ev)
SELECT stream, lower(key) AS key_lower, list_sort(list(DISTINCT key)) AS variants, count(DISTINCT seq) AS events
FROM k WHERE key IS NOT NULL GROUP BY ALL HAVING count(DISTINCT key) >= 2
