SELECT origin, username, stamp || '/' || hex(origin) || '/' || hex(username) AS request_id, 0::BIGINT AS seq,
       decision AS action, CASE WHEN decision = 'create' THEN origin || '_' || username END AS name, doc_id, content
FROM settled WHERE decision IN ('create', 'update')
