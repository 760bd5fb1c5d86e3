SELECT origin, outcome, count(*) AS n, coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM settled GROUP BY origin, outcome
