WITH texts AS (
  SELECT origin, body AS text, fetched_at FROM polls WHERE usable
  QUALIFY row_number() OVER (PARTITION BY body ORDER BY fetched_at, fetch_id) = 1
), lags AS (
  SELECT origin, min((epoch_us(received_at) - epoch_us(fetched_at)) // 1000) AS lag_ms
  FROM texts LEFT JOIN (FROM routed WHERE route IN ('create', 'update'))
    ON content = text AND received_at >= fetched_at
  GROUP BY origin, text
)
SELECT origin, count(*) AS n_texts, count(lag_ms) AS n_sent, count(*) FILTER (lag_ms <= 60000) AS n_in_time,
       avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY origin
