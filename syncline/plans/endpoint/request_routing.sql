SELECT request_id, seq, route,
       CASE WHEN accepted THEN name END AS name,
       CASE WHEN accepted THEN sent_doc_id END AS doc_id,
       CASE WHEN accepted THEN content END AS content
FROM routed
