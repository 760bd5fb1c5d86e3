WITH compared AS (
  SELECT coalesce(newer.listing_id, older.next_listing_id) AS listing_id,
         coalesce(newer.username, older.username) AS username,
         unnest(CASE WHEN older.username IS NULL THEN ['added']
                     WHEN newer.username IS NULL THEN ['removed']
                     ELSE [CASE WHEN coalesce(older.subscription_url, '') <> coalesce(newer.subscription_url, '')
                                THEN 'url_changed' END,
                           CASE WHEN coalesce(older.note, '') <> coalesce(newer.note, '')
                                THEN 'note_changed' END] END) AS change
  FROM listed older
  FULL JOIN listed newer ON newer.listing_id = older.next_listing_id AND newer.username = older.username
)
SELECT listing_id, username, change, origin, listed_at
FROM compared JOIN good_listings USING (listing_id)
WHERE listing_no > 1 AND change IS NOT NULL
