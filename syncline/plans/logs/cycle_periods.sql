SELECT origin, check_interval, count(*) AS n_periods, median(period_s) AS median_s, max(period_s) AS max_s,
       count(*) FILTER (period_s > 2 * check_interval::BIGINT) AS n_slow
FROM periods GROUP BY origin, check_interval
