SELECT doc_id, count(*) AS est_updates, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM routed WHERE route = 'update' AND doc_id IS NOT NULL
GROUP BY doc_id QUALIFY 200 * est_updates >= n_total
