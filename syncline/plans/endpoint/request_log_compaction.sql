SELECT request_id, seq, route AS action, doc_id
FROM effective
QUALIFY row_number() OVER (PARTITION BY doc_id, route ORDER BY seq, request_id)
        = CASE WHEN route = 'update' THEN count(*) OVER (PARTITION BY doc_id, route) ELSE 1 END
