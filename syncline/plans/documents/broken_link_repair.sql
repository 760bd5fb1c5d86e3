SELECT origin, username, doc_id AS old_doc_id,
       CASE WHEN trashed THEN 'trashed' ELSE 'missing' END AS problem,
       CASE WHEN new_hash IS NULL THEN 'waiting' ELSE 'recreated' END AS outcome,
       new_hash, coalesce(new_doc_note, note) AS note
FROM settled LEFT JOIN docs USING (doc_id)
WHERE doc_id IS NOT NULL AND trashed IS NOT false
