WITH ev AS (SELECT DISTINCT seq, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
f AS (
  SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.customer.id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(payload ->> '$.customer.id' AS BIGINT) END AS customer,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(payload ->> '$.amount' AS DOUBLE) END AS amount
  FROM ev),
t AS (SELECT customer, sum(amount) AS total, count(*) AS n FROM f
      WHERE customer IS NOT NULL AND amount IS NOT NULL GROUP BY customer)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer) AS INTEGER) AS rank, customer, total, n
FROM t ORDER BY rank LIMIT 10
