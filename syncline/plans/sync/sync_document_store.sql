SELECT doc_id AS doc_ref, doc_id, CASE WHEN written IS NULL THEN 'kept' ELSE 'updated' END AS change,
       title, coalesce(written, content) AS content, sharing, trashed
FROM docs LEFT JOIN (
  SELECT doc_id, last(content ORDER BY origin, username) AS written
  FROM settled WHERE outcome = 'updated' GROUP BY doc_id
) USING (doc_id)
UNION ALL
SELECT origin || '/' || username, new_doc_id, 'created', expected_title, content, 'link_view', false
FROM settled WHERE outcome = 'created'
