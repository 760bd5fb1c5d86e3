WITH due AS (
  SELECT listing_id, username, true AS due FROM listed WHERE subscription_url <> ''
), polled AS (
  SELECT DISTINCT listing_id, username, true AS polled
  FROM good_listings JOIN fetches USING (origin)
  WHERE fetched_at >= listed_at AND (next_listed_at IS NULL OR fetched_at < next_listed_at)
)
SELECT listing_id, origin, listed_at, count(due) AS n_due, count(*) FILTER (due AND polled) AS n_polled,
       n_due - n_polled AS n_missed, count(polled) - n_polled AS n_unexpected
FROM good_listings LEFT JOIN (FROM due FULL JOIN polled USING (listing_id, username)) USING (listing_id)
GROUP BY listing_id, origin, listed_at
