SELECT request_id,
       route = 'create' OR request_id IN (SELECT request_id FROM effective) AS ok,
       CASE WHEN route = 'create' THEN r.doc_id END AS doc_id,
       CASE WHEN route = 'create'
            THEN 'https://docs.example.com/document/d/' || r.doc_id || '/export?format=txt' END AS doc_link,
       CASE route WHEN 'no_body' THEN 'No body'
                  WHEN 'malformed' THEN 'Malformed body'
                  WHEN 'unauthorized' THEN 'Unauthorized'
                  WHEN 'unknown_action' THEN 'Unknown action: ' || coalesce(sent_action, 'undefined') END AS error
FROM routed r
