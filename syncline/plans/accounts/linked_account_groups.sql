WITH RECURSIVE ranked AS (
  SELECT *, row_number() OVER (ORDER BY origin, username) AS id FROM account_states
), ties AS (
  SELECT id AS a, min(id) OVER (PARTITION BY url) AS b FROM ranked WHERE url IS NOT NULL
  UNION SELECT id, min(id) OVER (PARTITION BY doc_id) FROM ranked WHERE doc_id IS NOT NULL
), both_ways AS MATERIALIZED (
  SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reach AS (
  SELECT id AS source, id FROM ranked WHERE id NOT IN (SELECT a FROM ties WHERE b < a)
  UNION SELECT source, b FROM reach JOIN both_ways ON a = id WHERE b > source
)
SELECT member.origin, member.username, head.origin AS group_origin, head.username AS group_username,
       count(*) OVER (PARTITION BY head.id) AS group_size
FROM (SELECT id, min(source) AS source FROM reach GROUP BY id) least_source
JOIN ranked member USING (id)
JOIN ranked head ON head.id = source
