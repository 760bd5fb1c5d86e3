SELECT body_hash AS fingerprint, count(DISTINCT body) AS n_texts,
       count(DISTINCT (origin, username)) AS n_accounts,
       count(*) FILTER (previous_hash = body_hash AND previous_body <> body) AS n_missed
FROM compared_polls GROUP BY body_hash HAVING n_texts > 1
