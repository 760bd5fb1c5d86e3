WITH gaps AS (
  SELECT *, epoch_ms(logged_at) - epoch_ms(lag(logged_at) OVER (PARTITION BY origin ORDER BY logged_at)) AS gap_ms
  FROM log_events
), numbered AS (
  SELECT *, count(*) FILTER (gap_ms > 30 * 60000) OVER (PARTITION BY origin ORDER BY logged_at) AS session_no FROM gaps
)
SELECT origin, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_lines,
       count(*) FILTER (event = 'users listed') AS n_cycles, count(*) FILTER (level = 'ERROR') AS n_errors
FROM numbered GROUP BY origin, session_no
