SELECT origin, element_no, username, subscription_url, note
FROM elements SEMI JOIN newest_listings USING (listing_id)
