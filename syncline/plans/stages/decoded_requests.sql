SELECT request_id, seq, CASE WHEN route IN ('no_body', 'malformed') THEN route END AS parse_error,
       sent_action AS action, name, sent_doc_id AS doc_id, content
FROM routed
