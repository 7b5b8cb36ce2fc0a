WITH r AS (SELECT DISTINCT request_id, path, received_at FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests),
u AS (SELECT path, count(*) AS requests, min(received_at) AS first_received, max(received_at) AS last_received
      FROM r WHERE path NOT IN (SELECT path FROM flow_routes) GROUP BY path),
n AS (SELECT u.path, any_value(f.path) AS route, count(f.path) AS hits
      FROM u LEFT JOIN flow_routes f ON lower(f.path) = lower(regexp_replace(trim(u.path, ' '), '/$', ''))
      GROUP BY u.path)
SELECT u.path, requests, first_received, last_received, CASE WHEN hits = 1 THEN route END AS near_route
FROM u JOIN n USING (path)
