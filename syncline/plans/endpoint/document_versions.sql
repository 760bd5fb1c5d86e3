WITH revisions AS (
  SELECT doc_id, request_id, route AS action, d.content AS first_content, d.trashed AS first_trashed,
         row_number() OVER document AS version,
         coalesce(last_value(CASE WHEN route <> 'delete' THEN e.content END IGNORE NULLS) OVER document,
                  d.content) AS text,
         coalesce(d.trashed, false) OR bool_or(route = 'delete') OVER document AS in_trash
  FROM effective e LEFT JOIN docs d USING (doc_id)
  WINDOW document AS (PARTITION BY doc_id ORDER BY seq, request_id)
)
SELECT doc_id, version, request_id, action, md5(text)[:12] AS content_hash, in_trash AS trashed,
       text IS NOT DISTINCT FROM lag(text, 1, first_content) OVER history
         AND in_trash IS NOT DISTINCT FROM lag(in_trash, 1, first_trashed) OVER history AS redundant
FROM revisions
WINDOW history AS (PARTITION BY doc_id ORDER BY version)
