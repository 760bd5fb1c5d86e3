-- With the same fetches, whatever the first pass writes is unchanged in the second.
SELECT 1 AS pass_no, origin, outcome, count(*) AS n FROM settled GROUP BY ALL
UNION ALL
SELECT 2, origin, CASE WHEN outcome IN ('created', 'updated') THEN 'unchanged' ELSE outcome END, count(*)
FROM settled WHERE EXISTS (FROM settled WHERE outcome IN ('created', 'updated'))
GROUP BY ALL
