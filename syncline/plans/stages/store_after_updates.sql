SELECT docs.* REPLACE (replayed.content AS content) FROM docs JOIN replayed USING (doc_id)
