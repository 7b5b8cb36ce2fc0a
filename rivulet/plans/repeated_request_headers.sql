WITH r AS (SELECT DISTINCT ON (request_id) request_id, headers FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests),
h AS (SELECT request_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS pos FROM r),
n AS (SELECT request_id, pos, translate(h.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_lower,
             h.name AS name, h.value AS value FROM h WHERE h.name IS NOT NULL)
SELECT request_id, name_lower, list(value ORDER BY pos) AS "values", list(name ORDER BY pos) AS spellings
FROM n GROUP BY ALL HAVING count(*) >= 2
