WITH ev AS (SELECT DISTINCT seq, stream, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT seq, 'got ' || stream || ' #' || CAST(seq AS VARCHAR) || ': ' || coalesce(payload, 'null') AS line FROM ev
