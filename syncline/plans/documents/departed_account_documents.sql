SELECT origin, username, doc_id, listed_at AS last_listed_at,
       doc_id IN (SELECT doc_id FROM listed WHERE is_current AND doc_id IS NOT NULL) AS still_named
FROM (FROM listed QUALIFY listing_no = max(listing_no) OVER (PARTITION BY origin, username))
JOIN docs USING (doc_id)
WHERE NOT is_current AND NOT trashed AND sharing = 'link_view'
