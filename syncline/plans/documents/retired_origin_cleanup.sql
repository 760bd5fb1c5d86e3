SELECT origin, username, doc_id,
       CASE WHEN trashed IS NULL THEN 'no_document'
            WHEN trashed THEN 'already_trashed'
            WHEN doc_id IN (SELECT doc_id FROM account_states SEMI JOIN origins USING (origin)) THEN 'kept_in_use'
            ELSE 'trashed_now' END AS action
FROM account_states ANTI JOIN origins USING (origin) LEFT JOIN docs USING (doc_id)
