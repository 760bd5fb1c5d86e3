WITH newest_polls AS (
  SELECT url, body_hash AS new_hash FROM polls
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), judged AS (
  SELECT origin, username, note, doc_id, new_hash,
         CASE WHEN new_hash IS NULL THEN 'skipped'
              WHEN doc_id IS NULL THEN 'created'
              WHEN regexp_extract(note, '[?&]h=([a-f0-9]+)', 1) = new_hash THEN 'unchanged'
              WHEN doc_id IN (SELECT doc_id FROM docs) THEN 'updated'
              ELSE 'update_failed' END AS outcome
  FROM listed
  SEMI JOIN newest_listings USING (listing_id)
  LEFT JOIN origins USING (origin)
  LEFT JOIN newest_polls
    ON url = CASE WHEN starts_with(subscription_url, '/') THEN base_url || subscription_url
                  ELSE nullif(subscription_url, '') END
)
SELECT origin, username, outcome, doc_id AS old_doc_id, new_hash,
       CASE WHEN outcome IN ('created', 'updated')
            THEN 'https://docs.example.com/document/d/'
                 || coalesce(doc_id, 'd' || md5((FROM stamp) || '/' || hex(origin) || '/' || hex(username)))
                 || '/export?format=txt&h=' || new_hash || '#' || username
            ELSE note END AS note
FROM judged
