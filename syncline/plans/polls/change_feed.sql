SELECT fetch_id, origin, username, fetched_at,
       CASE WHEN previous_hash IS NULL THEN 'create' ELSE 'update' END AS decision,
       previous_hash AS old_hash, body_hash AS new_hash
FROM compared_polls WHERE body_hash IS DISTINCT FROM previous_hash
