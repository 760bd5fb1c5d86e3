WITH changes AS (
  SELECT fetch_id, origin, username, previous_fetch_id,
         [line FOR line IN split(previous_body, chr(10)) IF line <> ''] AS old_lines,
         [line FOR line IN split(body, chr(10)) IF line <> ''] AS new_lines
  FROM compared_polls WHERE body <> previous_body
), kept AS (
  SELECT fetch_id, count(*) AS n
  FROM (SELECT fetch_id, unnest(old_lines) FROM changes INTERSECT ALL SELECT fetch_id, unnest(new_lines) FROM changes)
  GROUP BY fetch_id
)
SELECT fetch_id, origin, username, previous_fetch_id,
       (len(new_lines) - coalesce(n, 0))::INT AS n_added,
       (len(old_lines) - coalesce(n, 0))::INT AS n_removed,
       coalesce(n, 0)::INT AS n_kept
FROM changes LEFT JOIN kept USING (fetch_id)
