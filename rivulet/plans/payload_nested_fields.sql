WITH ev AS (SELECT DISTINCT seq, payload FROM (SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM message_log) AS message_log),
j AS (SELECT seq, payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj FROM ev)
SELECT seq,
       CASE WHEN obj AND json_type(payload, '$.customer.id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(payload ->> '$.customer.id' AS BIGINT) END AS customer_id,
       CASE WHEN obj AND json_type(payload, '$.customer.tier') = 'VARCHAR' THEN payload ->> '$.customer.tier' END AS tier,
       CASE WHEN obj AND json_type(payload, '$.items') = 'ARRAY' THEN CAST(json_array_length(payload, '$.items') AS INTEGER) END AS item_count,
       CASE WHEN obj AND json_type(payload, '$.items[0].sku') = 'VARCHAR' THEN payload ->> '$.items[0].sku' END AS first_sku,
       CASE WHEN obj AND json_type(payload, '$.readings[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
            THEN CAST(payload ->> '$.readings[1]' AS DOUBLE) END AS reading_2
FROM j
