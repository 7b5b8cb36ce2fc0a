SELECT request_id, any_value(path) AS path, count(*) AS copies FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests GROUP BY request_id HAVING count(*) >= 2
