SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, origin, username,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_fetches,
       count(*) FILTER (status = 403) AS n_forbidden, last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM (
  SELECT *, count(*) FILTER (usable) OVER history AS n_usable, lead(fetched_at) OVER history AS next_at
  FROM polls WINDOW history AS (PARTITION BY origin, username ORDER BY fetched_at, fetch_id)
)
WHERE NOT usable GROUP BY origin, username, n_usable HAVING n_fetches >= 3
