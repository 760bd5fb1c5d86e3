WITH steps AS (
  SELECT origin, detail AS username, event[:6] AS action, line_no, logged_at, event LIKE '%started' AS starts
  FROM log_events
  WHERE detail IS NOT NULL AND event IN ('create started', 'create done', 'update started', 'update done')
), judged AS (
  SELECT *, starts AND lag(starts, 1, true) OVER backwards AS unfinished, bool_and(starts) OVER backwards AS is_open
  FROM steps WINDOW backwards AS (PARTITION BY origin, username, action ORDER BY line_no DESC)
)
SELECT origin, username, action, count(*) FILTER (starts) AS n_started,
       count(*) FILTER (unfinished) AS n_unfinished, count(*) FILTER (is_open) AS n_open,
       arg_max(logged_at, line_no) FILTER (unfinished) AS last_unfinished_at
FROM judged GROUP BY origin, username, action HAVING n_unfinished > 0
