WITH published AS (
  SELECT doc_id, coalesce(written, content) AS text
  FROM docs LEFT JOIN (
    SELECT doc_id, last(content ORDER BY origin, username) AS written
    FROM planned WHERE decision = 'update' GROUP BY doc_id
  ) USING (doc_id)
  WHERE NOT trashed AND sharing = 'link_view'
)
SELECT origin, username,
       CASE WHEN decision = 'create' THEN content ELSE text END AS served,
       CASE WHEN content IS NOT NULL THEN served IS NOT DISTINCT FROM content END AS is_current
FROM planned LEFT JOIN published USING (doc_id)
