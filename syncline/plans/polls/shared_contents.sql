SELECT sha256(body) AS body_sha256, strlen(body) AS n_bytes, count(DISTINCT url) AS n_urls,
       count(DISTINCT origin) AS n_origins, count(*) AS n_fetches,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM polls WHERE usable GROUP BY body HAVING n_urls > 1
