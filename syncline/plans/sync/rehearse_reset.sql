SELECT origin, username, subscription_url, '' AS note,
       coalesce(listed.note, '') <> '' AS had_note, doc_id AS released_doc_id
FROM listed SEMI JOIN newest_listings USING (listing_id)
