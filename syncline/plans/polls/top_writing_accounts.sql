SELECT origin, (row_number() OVER (PARTITION BY origin ORDER BY n_bytes DESC, username))::INT AS place,
       username, n_writes, n_bytes, n_bytes / sum(n_bytes) OVER (PARTITION BY origin) AS byte_share
FROM (
  SELECT origin, username, count(*) AS n_writes, sum(strlen(body))::BIGINT AS n_bytes
  FROM compared_polls WHERE body_hash IS DISTINCT FROM previous_hash GROUP BY origin, username
)
QUALIFY place <= 5
