WITH ev AS (SELECT DISTINCT seq, stream FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
p AS (SELECT * FROM (VALUES ('telemetry.*'), ('orders?'), ('audit%*')) t(pattern))
SELECT p.pattern, ev.seq, ev.stream FROM ev JOIN p ON ev.stream GLOB p.pattern
