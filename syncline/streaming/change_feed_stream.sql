SELECT fetch_id, origin, username,
       CASE WHEN previous_hash IS NULL THEN 'create' ELSE 'update' END AS decision, body_hash AS new_hash
FROM compared_polls WHERE body_hash IS DISTINCT FROM previous_hash
