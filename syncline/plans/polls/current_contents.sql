SELECT url, fetch_id, fetched_at, body AS content, body_hash AS new_hash, n_later AS n_unusable_since
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) - 1 AS n_later FROM polls)
WHERE usable QUALIFY n_later = min(n_later) OVER (PARTITION BY url)
