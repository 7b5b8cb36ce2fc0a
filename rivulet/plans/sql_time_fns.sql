WITH ev AS (SELECT DISTINCT seq, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT seq, CAST(hour(sent_at) AS INTEGER) AS hour, CAST(isodow(sent_at) AS INTEGER) AS iso_dow,
       date_trunc('minute', sent_at) AS minute_start, CAST(sent_at AS DATE) + 1 AS next_day,
       epoch_us(sent_at) // 1000 AS ms,
       CAST(floor((epoch_us(TIMESTAMP '2024-03-16 00:00:00') - epoch_us(sent_at)) / 1000000) AS BIGINT) AS age_s
FROM ev
