WITH users AS (
  SELECT listed.*, nullif(regexp_extract(note, '[?&]h=([a-f0-9]+)', 1), '') AS old_hash,
         CASE WHEN starts_with(subscription_url, '/') THEN base_url || subscription_url
              ELSE nullif(subscription_url, '') END AS url,
         doc_id IS NULL OR doc_id IN (SELECT doc_id FROM docs) AS writes
  FROM listed LEFT JOIN origins USING (origin)
),
outcomes AS (
  SELECT listing_id,
         CASE WHEN NOT usable THEN 'skipped'
              WHEN doc_id IS NULL AND lag(body_hash) OVER period IS NULL THEN 'created'
              WHEN body_hash = coalesce(CASE WHEN writes THEN lag(body_hash) OVER period END, old_hash) THEN 'unchanged'
              WHEN writes THEN 'updated'
              ELSE 'update_failed' END AS outcome
  FROM users JOIN polls USING (origin, username, url)
  WHERE fetched_at >= listed_at AND coalesce(fetched_at < next_listed_at, true)
  WINDOW period AS (PARTITION BY listing_id, username, usable ORDER BY fetched_at, fetch_id)
)
SELECT listing_id, origin, listed_at,
       CASE WHEN listing_state = 'ok' THEN json_array_length(users) ELSE 0 END::BIGINT AS n_users,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'created') AS n_created,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged,
       count(*) FILTER (outcome = 'updated') AS n_updated,
       count(*) FILTER (outcome = 'update_failed') AS n_update_failed
FROM judged_listings LEFT JOIN outcomes USING (listing_id)
GROUP BY ALL
