SELECT *,
       CASE action WHEN 'create' THEN json_object('action', action, 'username', name, 'content', content)
                   ELSE json_object('action', action, 'doc_id', doc_id, 'content', content) END::VARCHAR AS body
FROM (
  SELECT origin, username, decision AS action,
         CASE WHEN decision = 'create' THEN origin || '_' || username END AS name, doc_id, content
  FROM planned WHERE decision IN ('create', 'update')
)
