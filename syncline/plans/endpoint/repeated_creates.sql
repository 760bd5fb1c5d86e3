SELECT name, count(*) AS n_creates, count(DISTINCT content) AS n_contents,
       first(doc_id ORDER BY seq, request_id) AS first_doc_id,
       last(doc_id ORDER BY seq, request_id) AS last_doc_id
FROM routed WHERE route = 'create' GROUP BY name HAVING n_creates > 1
