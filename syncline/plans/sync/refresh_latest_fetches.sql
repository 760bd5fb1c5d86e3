SELECT url, fetched_at, fetch_id, CASE WHEN usable THEN body END AS content
FROM polls WHERE url IN (SELECT url FROM account_states)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
