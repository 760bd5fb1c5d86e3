SELECT origin, username, doc_id, title, expected_title,
       CASE WHEN title = legacy_title THEN 'legacy' ELSE 'other' END AS kind
FROM account_states JOIN docs USING (doc_id)
WHERE NOT trashed AND title <> expected_title
