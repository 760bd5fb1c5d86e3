SELECT fetch_id, url, body_hash AS new_hash, strlen(body) AS n_bytes FROM polls WHERE usable
