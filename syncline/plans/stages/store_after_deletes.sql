SELECT docs.* REPLACE (replayed.trashed AS trashed) FROM docs JOIN replayed USING (doc_id)
