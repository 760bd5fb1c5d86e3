SELECT request_id, name, fetch_id, (epoch_us(received_at) - epoch_us(fetched_at)) // 1000 AS lag_ms
FROM (FROM routed WHERE route = 'create')
LEFT JOIN (FROM polls WHERE usable) p
  ON name = origin || '_' || username AND content = p.body
 AND fetched_at BETWEEN received_at - INTERVAL 75 SECONDS AND received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
