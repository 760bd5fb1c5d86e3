WITH changes AS (
  SELECT origin, username, strlen(body) AS n_bytes, ' ' || chr(9) || chr(13) AS blanks,
         [trim(line, blanks) FOR line IN split(previous_body, chr(10)) IF trim(line, blanks) <> ''] AS old_lines,
         [trim(line, blanks) FOR line IN split(body, chr(10)) IF trim(line, blanks) <> ''] AS new_lines
  FROM compared_polls WHERE body <> previous_body
)
SELECT origin,
       CASE WHEN old_lines = new_lines THEN 'spacing'
            WHEN list_sort(old_lines) = list_sort(new_lines) THEN 'order'
            ELSE 'real' END AS kind,
       count(*) AS n_changes, count(DISTINCT username) AS n_accounts, sum(n_bytes)::BIGINT AS n_bytes
FROM changes GROUP BY origin, kind
