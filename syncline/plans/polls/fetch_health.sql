SELECT origin, timezone('UTC', fetched_at)::DATE AS day, count(*) AS n_fetches,
       count(*) FILTER (status IS NULL) AS n_no_answer,
       count(*) FILTER (status = 403) AS n_forbidden,
       count(*) FILTER (failed AND status <> 403) AS n_http_error,
       count(*) FILTER (NOT failed AND NOT usable) AS n_empty,
       count(*) FILTER (usable) AS n_usable,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM polls GROUP BY origin, day
