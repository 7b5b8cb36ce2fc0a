WITH ev AS (SELECT DISTINCT seq, stream, sent_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
m AS (SELECT *, max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS watermark,
             (epoch_us(sent_at) // 1000 - (epoch_us(sent_at) // 1000) % 900000) AS ws
      FROM ev),
l AS (SELECT *, coalesce(make_timestamp((ws + 900000) * 1000) <= watermark, false) AS late FROM m)
SELECT stream, make_timestamp(ws * 1000) AS window_start, count(*) FILTER (WHERE NOT late) AS n,
       count(*) FILTER (WHERE late) AS late
FROM l GROUP BY stream, ws HAVING count(*) FILTER (WHERE NOT late) > 0
