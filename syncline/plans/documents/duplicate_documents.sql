SELECT doc_id, title, is_named,
       first(doc_id) OVER (PARTITION BY title, content ORDER BY is_named DESC, doc_id) AS keeper_id,
       count(*) OVER (PARTITION BY title, content) AS group_size
FROM (
  SELECT *, doc_id IN (SELECT doc_id FROM account_states WHERE doc_id IS NOT NULL) AS is_named
  FROM docs WHERE NOT trashed AND content IS NOT NULL
)
QUALIFY group_size > 1
