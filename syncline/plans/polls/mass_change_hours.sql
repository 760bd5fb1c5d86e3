SELECT origin, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(DISTINCT username) AS n_compared,
       count(DISTINCT username) FILTER (body <> previous_body) AS n_changed,
       n_changed / n_compared AS changed_share
FROM compared_polls WHERE previous_body IS NOT NULL
GROUP BY origin, hour_start HAVING n_compared >= 5 AND changed_share >= 0.5
