SELECT origin, username, doc_id,
       CASE WHEN trashed IS NULL THEN 'missing'
            WHEN trashed THEN 'trashed'
            WHEN sharing IS DISTINCT FROM 'link_view' THEN 'unshared'
            WHEN coalesce(content, '') = '' THEN 'blank' END AS problem
FROM account_states LEFT JOIN docs USING (doc_id)
WHERE doc_id IS NOT NULL AND problem IS NOT NULL
