SELECT *, live_bytes / nullif(sum(live_bytes) OVER (), 0) AS live_share
FROM (
  SELECT coalesce(least_origin, '(none)') AS owner, count(*) AS n_docs, count(*) FILTER (trashed) AS n_trashed,
         coalesce(sum(strlen(content)) FILTER (NOT trashed), 0)::BIGINT AS live_bytes,
         coalesce(sum(strlen(content)) FILTER (trashed), 0)::BIGINT AS trashed_bytes
  FROM docs
  LEFT JOIN (SELECT doc_id, min(origin) AS least_origin FROM account_states GROUP BY doc_id) USING (doc_id)
  GROUP BY owner
)
