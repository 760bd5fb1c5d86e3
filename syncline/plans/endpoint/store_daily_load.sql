SELECT minute::DATE AS day, coalesce(route, 'all') AS route, sum(n)::BIGINT AS n_requests,
       sum(n_bytes)::BIGINT AS body_bytes, max(n) AS peak_per_minute
FROM (
  SELECT date_trunc('minute', timezone('UTC', received_at)) AS minute, route, count(*) AS n,
         coalesce(sum(strlen(body)), 0) AS n_bytes
  FROM routed GROUP BY GROUPING SETS ((minute, route), (minute))
)
GROUP BY ALL
