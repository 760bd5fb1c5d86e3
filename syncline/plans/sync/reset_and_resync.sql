SELECT origin, username,
       CASE WHEN new_hash IS NULL THEN 'skipped' ELSE 'created' END AS outcome,
       CASE WHEN new_hash IS NOT NULL THEN expected_title END AS title,
       new_hash, docs.doc_id AS abandoned_doc_id, coalesce(new_doc_note, '') AS note
FROM settled LEFT JOIN docs USING (doc_id)
