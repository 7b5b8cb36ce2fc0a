WITH r AS (SELECT DISTINCT request_id, path, received_at, body FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests)
SELECT f.route_id, date_trunc('hour', r.received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE r.body IS NOT NULL AND try(decode(r.body)) IS NULL) AS bad_utf8,
       count(*) FILTER (WHERE r.body IS NULL OR octet_length(r.body) = 0) AS no_body
FROM r JOIN flow_routes f ON f.path = r.path GROUP BY ALL
