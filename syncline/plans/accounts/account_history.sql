SELECT first(listing_id ORDER BY listing_no) AS first_listing_id, username, origin, url AS subscription_url,
       doc_id, min(listed_at) AS valid_from, last(next_listed_at ORDER BY listing_no) AS valid_to,
       count(*) AS n_listings
FROM (
  SELECT *, nullif(subscription_url, '') AS url,
         listing_no - row_number() OVER (PARTITION BY origin, username, url, doc_id ORDER BY listing_no) AS run
  FROM listed
)
GROUP BY origin, username, url, doc_id, run
