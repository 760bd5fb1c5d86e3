SELECT given_id AS doc_id, origin, username, min(replied_at) AS created_at
FROM answers
ANTI JOIN written_back ON given_id = regexp_extract(note, '/document/d/([a-zA-Z0-9_-]+)', 1)
WHERE ok AND given_id IS NOT NULL
GROUP BY given_id, origin, username
