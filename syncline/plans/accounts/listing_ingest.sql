SELECT listing_id, element_no, origin, listed_at, username, subscription_url, note,
       CASE WHEN username IS NULL THEN 'invalid'
            WHEN coalesce(subscription_url, '') = '' THEN 'skip_no_url' END AS skip_reason
FROM elements
