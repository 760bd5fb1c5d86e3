SELECT origin, min(line_no) AS first_line_no, arg_min(logged_at, line_no) AS first_at,
       arg_max(logged_at, line_no) AS last_at, count(*) AS n_starts, last(next_at ORDER BY line_no) AS recovered_at
FROM (
  SELECT *, count(*) FILTER (event = 'users listed') OVER service AS n_passes, lead(logged_at) OVER service AS next_at
  FROM log_events WHERE event IN ('service started', 'users listed')
  WINDOW service AS (PARTITION BY origin ORDER BY line_no)
)
WHERE event = 'service started' GROUP BY origin, n_passes HAVING n_starts >= 3
