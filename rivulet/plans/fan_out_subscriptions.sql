WITH v AS (
WITH s AS (
  SELECT *, list_filter(list_transform(string_split(streams, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS names,
         CASE time_unit WHEN 'SECONDS' THEN 1000 WHEN 'MINUTES' THEN 60000 WHEN 'HOURS' THEN 3600000
                        WHEN 'DAYS' THEN 86400000 END AS unit_ms,
         regexp_full_match(filter_expression, '\s*payload\.[A-Za-z_][A-Za-z0-9_]*\s*(==|!=)\s*"[^"]*"\s*')
         OR regexp_full_match(filter_expression, '\s*payload\.[A-Za-z_][A-Za-z0-9_]*\s*>\s*-?[0-9]+(\.[0-9]+)?\s*') AS good_filter
  FROM subscriptions),
r AS (
  SELECT *, CASE
      WHEN kind IS NULL OR kind NOT IN ('listen', 'query') THEN 'unknown_kind'
      WHEN len(names) = 0 THEN 'no_streams'
      WHEN "interval" IS NOT NULL AND time_unit IS NULL THEN 'interval_without_unit'
      WHEN "interval" IS NULL AND time_unit IS NOT NULL THEN 'unit_without_interval'
      WHEN time_unit IS NOT NULL AND unit_ms IS NULL THEN 'unknown_unit'
      WHEN "interval" IS NOT NULL AND "interval" <= 0 THEN 'bad_interval'
      WHEN kind = 'query' AND (query_text IS NULL OR trim(query_text) = '') THEN 'missing_query'
      WHEN kind = 'listen' AND filter_expression IS NOT NULL AND NOT good_filter THEN 'bad_filter' END AS reason
  FROM s)
SELECT subscription_id, reason IS NULL AS valid, reason,
       CASE WHEN kind = 'query' THEN 'query'
            WHEN kind = 'listen' AND "interval" IS NOT NULL AND time_unit IS NOT NULL THEN 'window'
            WHEN kind = 'listen' AND "interval" IS NULL AND time_unit IS NULL THEN 'flush' END AS mode,
       names, "interval" * unit_ms AS window_ms
FROM r
),
n AS (SELECT DISTINCT subscription_id, unnest(names) AS name FROM v WHERE valid),
ev AS (SELECT DISTINCT seq, stream FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log)
SELECT DISTINCT n.subscription_id, ev.seq, ev.stream
FROM n JOIN ev ON n.name = ev.stream OR n.name = '*'
