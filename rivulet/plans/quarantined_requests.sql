SELECT DISTINCT request_id, path, received_at, 'no_route' AS reason
FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests WHERE path NOT IN (SELECT path FROM flow_routes)
