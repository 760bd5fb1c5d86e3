WITH applied AS (
  SELECT listing_id, username, bool_or(r.route = 'delete') AS deleted,
         last(r.content ORDER BY r.seq, r.request_id) FILTER (r.route <> 'delete') AS written
  FROM listed l JOIN effective r ON r.doc_id = l.doc_id AND r.received_at < l.listed_at
  LEFT JOIN docs d ON d.doc_id = l.doc_id
  GROUP BY listing_id, username
  HAVING bool_or(d.doc_id IS NOT NULL OR r.route = 'create')
),
served AS (
  SELECT listing_id, username, origin, listed_at, doc_id, coalesce(written, content) AS text,
         CASE WHEN trashed IS NULL THEN NOT deleted
              ELSE NOT trashed AND sharing = 'link_view' AND deleted IS NOT TRUE END AS is_served
  FROM listed LEFT JOIN docs USING (doc_id) LEFT JOIN applied USING (listing_id, username)
),
own AS (
  SELECT listing_id, username, bool_or(body = text) AS was_own,
         last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id, last(body ORDER BY fetched_at, fetch_id) AS latest
  FROM served JOIN polls USING (origin, username)
  WHERE usable AND fetched_at < listed_at
  GROUP BY listing_id, username
)
SELECT listing_id, username, origin, listed_at, doc_id, fetch_id,
       CASE WHEN doc_id IS NULL THEN 'no_link'
            WHEN is_served IS NOT TRUE THEN 'broken'
            WHEN fetch_id IS NULL THEN 'unpolled'
            WHEN text = latest THEN 'current'
            WHEN was_own THEN 'outdated'
            WHEN EXISTS (FROM polls p WHERE p.usable AND p.body = text AND p.fetched_at < listed_at) THEN 'foreign'
            ELSE 'other' END AS state
FROM served LEFT JOIN own USING (listing_id, username)
