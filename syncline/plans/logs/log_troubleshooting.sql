SELECT origin,
       CASE WHEN event = 'login failed' THEN 'login'
            WHEN event = 'fetch failed' AND starts_with(detail, '403') THEN 'device_lock'
            WHEN event IN ('create failed', 'store call failed') THEN 'endpoint'
            WHEN event = 'settings incomplete' THEN 'settings'
            ELSE 'other' END AS cause,
       count(*) AS n_errors, count(DISTINCT timezone('UTC', logged_at)::DATE) AS n_days,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM log_events WHERE level = 'ERROR' GROUP BY origin, cause
