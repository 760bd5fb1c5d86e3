SELECT check_interval, count(*) AS n_periods,
       CASE WHEN count(DISTINCT n) > 1 THEN regr_slope(period_s, n) END AS seconds_per_user,
       CASE WHEN count(DISTINCT n) > 1 THEN regr_intercept(period_s, n) END AS base_s
FROM (SELECT *, TRY_CAST(n_users AS INT) AS n FROM periods)
WHERE regexp_full_match(n_users, '[0-9]{1,9}') AND period_s <= 7200
GROUP BY check_interval
