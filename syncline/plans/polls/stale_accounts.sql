WITH aged AS (
  SELECT *, epoch_us(max(fetched_at) OVER ()) - epoch_us(fetched_at) AS age_us,
         row_number() OVER (PARTITION BY origin, username ORDER BY fetched_at DESC, fetch_id DESC) - 1 AS n_later
  FROM polls
)
SELECT origin, username, max(fetched_at) FILTER (usable) AS last_usable_at,
       min(age_us) FILTER (usable) // 1000000 AS age_s,
       coalesce(min(n_later) FILTER (usable), count(fetch_id)) AS n_tries_since
FROM account_states LEFT JOIN aged USING (origin, username)
WHERE subscription_url <> ''
GROUP BY origin, username
HAVING last_usable_at IS NULL OR min(age_us) FILTER (usable) > 48 * 3600 * 1000000::BIGINT
