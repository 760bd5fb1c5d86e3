SELECT origin, listing_id, coalesce(listing_state, 'none') AS listing_state,
       CASE WHEN listing_state = 'ok' THEN json_array_length(users) ELSE 0 END::BIGINT AS n
FROM origins LEFT JOIN newest_listings USING (origin)
