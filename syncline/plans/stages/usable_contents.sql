SELECT fetch_id, url, body AS content FROM polls WHERE usable
