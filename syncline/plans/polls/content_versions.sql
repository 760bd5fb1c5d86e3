WITH marked AS (
  SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS is_new
  FROM polls WHERE usable
), numbered AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS version FROM marked
)
SELECT url, version, body_hash AS content_hash, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS replaced_at, count(*) AS n_fetches
FROM numbered GROUP BY url, version, body_hash
