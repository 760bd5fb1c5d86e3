SELECT * FROM docs
UNION ALL
SELECT doc_id, title, effective.content, 'link_view', false
FROM effective JOIN replayed USING (doc_id) WHERE route = 'create'
