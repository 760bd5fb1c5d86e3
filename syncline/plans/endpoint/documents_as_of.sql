WITH earlier AS (
  SELECT * FROM effective WHERE received_at < TIMESTAMPTZ '2025-03-06 12:00:00+00'
), restored AS (
  SELECT doc_id, coalesce(written, content) AS content, coalesce(trashed OR deleted, false) AS trashed
  FROM docs FULL JOIN (
    SELECT doc_id, bool_or(route = 'create') AS created, bool_or(route = 'delete') AS deleted,
           last(content ORDER BY seq, request_id) FILTER (route <> 'delete') AS written
    FROM earlier GROUP BY doc_id
  ) USING (doc_id)
  WHERE docs.doc_id IS NOT NULL OR created
)
SELECT restored.*,
       restored.content IS DISTINCT FROM replayed.content OR restored.trashed <> replayed.trashed AS changed_since
FROM restored JOIN replayed USING (doc_id)
