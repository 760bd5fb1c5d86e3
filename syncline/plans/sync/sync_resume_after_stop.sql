SELECT origin, count(*) AS n_accounts,
       count(*) FILTER (outcome = 'created') AS docs_created,
       count(*) FILTER (outcome IN ('created', 'updated')) AS notes_rewritten,
       count(*) FILTER (outcome = 'update_failed') AS still_pending
FROM settled GROUP BY origin
