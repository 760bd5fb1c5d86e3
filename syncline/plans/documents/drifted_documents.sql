SELECT origin, username, doc_id, old_hash AS note_hash, md5(docs.content)[:12] AS doc_hash,
       new_hash IS NOT DISTINCT FROM old_hash AS unnoticed
FROM planned JOIN docs USING (doc_id)
WHERE doc_hash <> old_hash
