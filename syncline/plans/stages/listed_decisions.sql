WITH newest_polls AS (
  SELECT url, body_hash AS new_hash FROM polls
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), states AS (
  SELECT *, nullif(regexp_extract(note, '/document/d/([a-zA-Z0-9_-]+)', 1), '') AS doc_id,
         nullif(regexp_extract(note, '[?&]h=([a-f0-9]+)', 1), '') AS old_hash,
         CASE WHEN starts_with(subscription_url, '/') THEN base_url || subscription_url
              ELSE nullif(subscription_url, '') END AS url
  FROM elements SEMI JOIN newest_listings USING (listing_id) LEFT JOIN origins USING (origin)
)
SELECT origin, element_no, username,
       CASE WHEN username IS NULL THEN 'invalid'
            WHEN coalesce(subscription_url, '') = '' THEN 'skip_no_url'
            WHEN new_hash IS NULL THEN 'skip_no_content'
            WHEN doc_id IS NULL THEN 'create'
            WHEN old_hash = new_hash THEN 'unchanged'
            ELSE 'update' END AS decision,
       doc_id, old_hash, new_hash
FROM states LEFT JOIN newest_polls USING (url)
