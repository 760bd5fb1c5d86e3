SELECT origin, username, count(*) AS n_polls, count(DISTINCT body) AS n_texts,
       count(*) FILTER (changed) AS n_changes, count(*) FILTER (changed AND seen) AS n_returns,
       max(fetched_at) FILTER (changed AND seen) AS last_return_at
FROM (
  SELECT *, body <> previous_body AS changed,
         row_number() OVER (PARTITION BY origin, username, body ORDER BY fetched_at, fetch_id) > 1 AS seen
  FROM compared_polls
)
GROUP BY origin, username HAVING n_returns > 0
