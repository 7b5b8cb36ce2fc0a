WITH r AS (SELECT DISTINCT ON (request_id) request_id, headers FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM inbound_requests) AS inbound_requests),
h AS (SELECT request_id, list_filter(headers, lambda x: lower(x.name) = 'x-forwarded-for')[1] AS fwd FROM r)
SELECT request_id,
       nullif(trim(split_part(fwd.value, ',', 1), ' '), '') AS client,
       CASE WHEN fwd IS NOT NULL THEN CAST(len(string_split(fwd.value, ',')) AS INTEGER) END AS hops
FROM h
