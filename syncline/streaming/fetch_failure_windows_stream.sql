SELECT origin, window_start, count(*) AS n_fetches, count(*) FILTER (failed) AS n_failed,
       n_failed >= 5 AND 2 * n_failed > n_fetches AS alert
FROM (
  SELECT origin, failed, to_timestamp((epoch_us(fetched_at) // 300000000 - unnest([0, 1])) * 300) AS window_start
  FROM polls
)
GROUP BY origin, window_start
