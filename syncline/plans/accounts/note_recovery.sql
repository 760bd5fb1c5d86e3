WITH lost AS (
  SELECT origin, username, note, expected_title FROM account_states WHERE doc_id IS NULL
), candidates AS (
  SELECT origin, username, doc_id, md5(content)[:12] AS doc_hash
  FROM lost
  JOIN (SELECT DISTINCT origin, username, body FROM polls WHERE usable) USING (origin, username)
  JOIN (FROM docs ANTI JOIN account_states USING (doc_id)) ON title = expected_title AND content = body
  WHERE NOT trashed AND sharing = 'link_view'
  QUALIFY count(*) OVER (PARTITION BY doc_id) = 1
)
SELECT origin, username, count(c.doc_id) AS n_candidates, min(c.doc_id) AS doc_id,
       coalesce('https://docs.example.com/document/d/' || min(c.doc_id) || '/export?format=txt&h='
                || arg_min(doc_hash, c.doc_id) || '#' || username, lost.note) AS note
FROM lost LEFT JOIN candidates c USING (origin, username)
GROUP BY origin, username, lost.note
