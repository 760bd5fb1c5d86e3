SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, route,
       count(*) AS n_requests, count(DISTINCT sent_secret) FILTER (route = 'unauthorized') AS n_secrets,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM routed WHERE NOT accepted GROUP BY hour_start, route
