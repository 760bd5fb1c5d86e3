SELECT origin, username,
       last(subscription_url ORDER BY listing_no) AS subscription_url, last(note ORDER BY listing_no) AS note,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at, bool_or(is_current) AS is_present
FROM listed GROUP BY origin, username
