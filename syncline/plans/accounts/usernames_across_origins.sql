SELECT username, count(*) AS n_origins, count(doc_id) AS n_linked, count(DISTINCT doc_id) AS n_docs,
       n_docs < n_linked AS clash
FROM account_states GROUP BY username HAVING n_origins > 1
