WITH users AS (
  SELECT listed.*, nullif(regexp_extract(note, '[?&]h=([a-f0-9]+)', 1), '') AS old_hash,
         CASE WHEN starts_with(subscription_url, '/') THEN base_url || subscription_url
              ELSE nullif(subscription_url, '') END AS url,
         coalesce(doc_id, 'new ' || listing_id || ' ' || username) AS target
  FROM listed LEFT JOIN origins USING (origin)
),
writes AS (
  SELECT origin, username, listing_id, target, fetched_at, fetch_id, body, body_hash,
         doc_id IS NULL AND lag(fetch_id) OVER period IS NULL AS creates
  FROM users JOIN polls USING (origin, username, url)
  WHERE usable AND fetched_at >= listed_at AND coalesce(fetched_at < next_listed_at, true)
    AND (doc_id IS NULL OR doc_id IN (SELECT doc_id FROM docs))
  WINDOW period AS (PARTITION BY listing_id, username ORDER BY fetched_at, fetch_id)
  QUALIFY creates OR body_hash IS DISTINCT FROM coalesce(lag(body_hash) OVER period, old_hash)
)
SELECT origin, username, is_current AS is_present,
       coalesce(n_created, 0) AS n_created, coalesce(n_updated, 0) AS n_updated,
       coalesce(written_hash, old_hash) AS note_hash, coalesce(written_text, content) AS content
FROM (
  FROM users QUALIFY row_number() OVER (PARTITION BY origin, username ORDER BY listing_no DESC) = 1
)
LEFT JOIN (
  SELECT origin, username, count(*) FILTER (creates) AS n_created, count(*) FILTER (NOT creates) AS n_updated
  FROM writes GROUP BY ALL
) USING (origin, username)
LEFT JOIN (
  SELECT listing_id, username, last(body_hash ORDER BY fetched_at, fetch_id) AS written_hash FROM writes GROUP BY ALL
) USING (listing_id, username)
LEFT JOIN (
  SELECT target, last(body ORDER BY fetched_at, fetch_id) AS written_text FROM writes GROUP BY ALL
) USING (target)
LEFT JOIN docs USING (doc_id)
