WITH claims AS (
  SELECT s.*, s.content IS NOT DISTINCT FROM d.content AS is_held,
         row_number() OVER (
           PARTITION BY doc_id
           ORDER BY s.content IS NULL, s.content IS DISTINCT FROM d.content, origin DESC, username DESC
         ) = 1 AS owns
  FROM settled s JOIN docs d USING (doc_id) WHERE NOT trashed
)
SELECT origin, username, doc_id AS old_doc_id,
       CASE WHEN content IS NULL THEN 'waiting' WHEN NOT owns THEN 'split'
            WHEN is_held THEN 'kept' ELSE 'rewritten' END AS outcome,
       new_hash,
       CASE WHEN content IS NULL OR (owns AND old_hash = new_hash) THEN note
            WHEN NOT owns THEN new_doc_note
            ELSE 'https://docs.example.com/document/d/' || doc_id || '/export?format=txt&h=' || new_hash
                 || '#' || username END AS note
FROM claims
