SELECT origin, username, doc_id AS old_doc_id,
       CASE WHEN trashed IS NOT NULL THEN 'existing'
            WHEN doc_id IS NOT NULL THEN 'dangling'
            WHEN fetch_id IS NOT NULL THEN 'new'
            ELSE 'none' END AS link_state,
       CASE WHEN link_state = 'dangling' THEN old_hash ELSE coalesce(body_hash, old_hash) END AS note_hash,
       fetch_id AS last_fetch_id
FROM account_states
LEFT JOIN docs USING (doc_id)
LEFT JOIN (
  SELECT url, fetch_id, body_hash FROM polls WHERE usable
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (url)
