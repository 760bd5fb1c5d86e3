SELECT origin,
       count(username) AS n_accounts,
       count(nullif(subscription_url, '')) AS n_urls,
       count(*) FILTER (decision IN ('create', 'update')) AS n_writes,
       2 + n_urls + 2 * n_writes AS n_calls,
       2 * n_accounts + coalesce(check_interval, 60) AS min_period_s
FROM origins LEFT JOIN planned USING (origin)
GROUP BY origin, check_interval
