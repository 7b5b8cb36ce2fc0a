WITH ev AS (SELECT DISTINCT seq, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
g AS (SELECT stream, sent_at AS gap_start,
             epoch_us(lead(sent_at) OVER (PARTITION BY stream ORDER BY sent_at, seq)) // 1000 - epoch_us(sent_at) // 1000 AS gap_ms
      FROM ev),
c AS (SELECT stream, count(*) AS events FROM ev GROUP BY stream)
SELECT stream, max(gap_ms) AS gap_ms, arg_min(gap_start, (-gap_ms, gap_start)) AS gap_start, any_value(events) AS events
FROM g JOIN c USING (stream) WHERE gap_ms IS NOT NULL GROUP BY stream
