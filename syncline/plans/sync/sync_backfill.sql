WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT origin, username, body_hash,
         row_number() OVER (PARTITION BY origin, username ORDER BY fetched_at, fetch_id) AS poll_no
  FROM polls
), walk AS (
  SELECT origin, username, 0::BIGINT AS poll_no, doc_id IS NOT NULL AS has_id,
         doc_id IS NULL OR doc_id IN (SELECT doc_id FROM docs) AS writable,
         old_hash AS held_hash, NULL::VARCHAR AS outcome
  FROM account_states
  UNION ALL
  SELECT origin, username, poll_no, has_id OR outcome = 'created', writable,
         CASE WHEN outcome IN ('created', 'updated') THEN body_hash ELSE held_hash END, outcome
  FROM (
    SELECT p.*, has_id, writable, held_hash,
           CASE WHEN body_hash IS NULL THEN 'skipped'
                WHEN NOT has_id THEN 'created'
                WHEN body_hash = held_hash THEN 'unchanged'
                WHEN writable THEN 'updated'
                ELSE 'update_failed' END AS outcome
    FROM walk w JOIN numbered p
      ON p.origin = w.origin AND p.username = w.username AND p.poll_no = w.poll_no + 1
  )
)
SELECT origin, username,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'created') AS n_created,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged,
       count(*) FILTER (outcome = 'updated') AS n_updated,
       count(*) FILTER (outcome = 'update_failed') AS n_update_failed,
       last(held_hash ORDER BY poll_no) AS final_hash
FROM walk GROUP BY origin, username
