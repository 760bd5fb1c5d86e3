SELECT doc_id, count(*) AS n_accounts, count(DISTINCT origin) AS n_origins, count(DISTINCT url) AS n_urls,
       count(trashed) > 0 AS in_store, n_urls > 1 AS conflicting
FROM account_states LEFT JOIN docs USING (doc_id)
WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING n_accounts > 1
