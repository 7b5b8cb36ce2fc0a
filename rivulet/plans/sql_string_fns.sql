WITH ev AS (SELECT DISTINCT seq, stream FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT seq, upper(stream) AS upper_name, CAST(length(stream) AS INTEGER) AS name_len, trim(stream, ' ') AS trimmed,
       substring(stream, 1, 3) AS head3, CAST(strpos(stream, '.') AS INTEGER) AS dot_pos,
       stream || '#' || CAST(seq AS VARCHAR) AS joined
FROM ev
