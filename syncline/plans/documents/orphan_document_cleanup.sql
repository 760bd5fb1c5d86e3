WITH in_use AS (
  SELECT doc_id FROM account_states UNION SELECT doc_id FROM listed WHERE is_current
)
SELECT doc_id,
       CASE WHEN docs.trashed THEN 'already_trashed'
            WHEN in_use.doc_id IS NOT NULL THEN 'kept'
            ELSE 'trashed_now' END AS action,
       action <> 'kept' AS trashed,
       CASE WHEN action = 'trashed_now' THEN coalesce(strlen(content), 0) ELSE 0 END AS freed_bytes
FROM docs LEFT JOIN in_use USING (doc_id)
