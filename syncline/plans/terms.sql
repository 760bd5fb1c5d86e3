-- Terms shared by the jobs' statements.
WITH RECURSIVE
account_states AS (
  SELECT a.*,
         CASE WHEN starts_with(subscription_url, '/') THEN base_url || subscription_url
              ELSE nullif(subscription_url, '') END AS url,
         nullif(regexp_extract(note, '/document/d/([a-zA-Z0-9_-]+)', 1), '') AS doc_id,
         nullif(regexp_extract(note, '[?&]h=([a-f0-9]+)', 1), '') AS old_hash,
         CASE WHEN coalesce(note, '') = '' THEN 'empty'
              WHEN length(old_hash) = 12
               AND note = 'https://docs.example.com/document/d/' || doc_id || '/export?format=txt&h='
                          || old_hash || '#' || username THEN 'canonical'
              WHEN doc_id IS NOT NULL THEN 'linked'
              ELSE 'free_text' END AS form,
         regexp_replace(a.origin || '_' || username, '[\x{10000}-\x{10FFFF}]', '??', 'g') AS name_units,
         regexp_replace(name_units, '[^a-zA-Z0-9._-]', '_', 'g') AS legacy_title,
         legacy_title[instr(name_units, '_') + 1:] AS expected_title
  FROM (SELECT DISTINCT * FROM accounts) a LEFT JOIN origins USING (origin)
),
polls AS (
  SELECT DISTINCT *,
         status IS NULL OR status BETWEEN 400 AND 599 AS failed,
         NOT failed AND coalesce(body, '') <> '' AS usable,
         CASE WHEN usable THEN md5(body)[:12] END AS body_hash
  FROM fetches
),
compared_polls AS (
  SELECT *,
         lag(body) OVER account AS previous_body,
         lag(body_hash) OVER account AS previous_hash,
         lag(fetch_id) OVER account AS previous_fetch_id
  FROM polls WHERE usable
  WINDOW account AS (PARTITION BY origin, username ORDER BY fetched_at, fetch_id)
),
planned AS (
  SELECT a.*, CASE WHEN usable THEN body END AS content, body_hash AS new_hash,
         CASE WHEN coalesce(subscription_url, '') = '' THEN 'skip_no_url'
              WHEN body_hash IS NULL THEN 'skip_no_content'
              WHEN doc_id IS NULL THEN 'create'
              WHEN old_hash IS DISTINCT FROM body_hash THEN 'update'
              ELSE 'unchanged' END AS decision
  FROM account_states a LEFT JOIN (
    SELECT url, usable, body, body_hash FROM polls
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
  ) USING (url)
),
stamp AS (SELECT coalesce(bit_xor(('0x' || md5(doc_id)[:15])::BIGINT), 0) AS stamp FROM docs),
settled AS (
  SELECT *,
         'd' || md5(stamp || '/' || hex(origin) || '/' || hex(username)) AS new_doc_id,
         'https://docs.example.com/document/d/' || new_doc_id || '/export?format=txt&h=' || new_hash
           || '#' || username AS new_doc_note,
         CASE WHEN decision = 'create' THEN 'created'
              WHEN decision = 'update' AND doc_id IN (SELECT doc_id FROM docs) THEN 'updated'
              WHEN decision = 'update' THEN 'update_failed'
              WHEN decision = 'unchanged' THEN 'unchanged'
              ELSE 'skipped' END AS outcome
  FROM (SELECT *, (FROM stamp) AS stamp FROM planned)
),
answers AS (
  SELECT DISTINCT *,
         status IS NULL OR status BETWEEN 400 AND 599 AS failed,
         CASE WHEN NOT failed AND json_valid(body) THEN body END AS answer,
         (answer -> '$.ok')::VARCHAR IS NOT DISTINCT FROM 'true' AS ok,
         nullif(answer ->> '$.doc_id', '') AS given_id,
         nullif(answer ->> '$.doc_link', '') AS given_link
  FROM replies
),
written_back AS (
  SELECT origin, username,
         decision IN ('create', 'update') AND ok AND coalesce(doc_id, given_id) IS NOT NULL AS acknowledged,
         CASE WHEN acknowledged THEN decision || 'd'
              WHEN decision IN ('create', 'update') THEN decision || '_failed'
              WHEN decision = 'unchanged' THEN decision
              ELSE 'skipped' END AS outcome,
         coalesce(CASE WHEN decision = 'create' THEN given_link END,
                  'https://docs.example.com/document/d/' || coalesce(doc_id, given_id) || '/export?format=txt') AS link,
         CASE WHEN acknowledged THEN link || '&h=' || new_hash || '#' || username ELSE planned.note END AS note
  FROM planned LEFT JOIN (
    FROM answers QUALIFY row_number() OVER (PARTITION BY origin, username ORDER BY replied_at DESC, reply_id DESC) = 1
  ) USING (origin, username)
),
judged_listings AS (
  SELECT DISTINCT listing_id, origin, listed_at,
         CASE WHEN json_valid(body) THEN body END -> '$.users' AS users,
         CASE WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'failed'
              WHEN json_type(users) = 'ARRAY' THEN 'ok'
              ELSE 'unreadable' END AS listing_state
  FROM listings
),
newest_listings AS (
  SELECT * FROM judged_listings
  QUALIFY row_number() OVER (PARTITION BY origin ORDER BY listed_at DESC, listing_id DESC) = 1
),
good_listings AS (
  SELECT *,
         row_number() OVER server AS listing_no,
         lead(listed_at) OVER server AS next_listed_at,
         lead(listing_id) OVER server AS next_listing_id
  FROM judged_listings WHERE listing_state = 'ok'
  WINDOW server AS (PARTITION BY origin ORDER BY listed_at, listing_id)
),
elements AS (
  SELECT * EXCLUDE (element),
         element ->> '$.username' AS username,
         element ->> '$.subscription_url' AS subscription_url,
         element ->> '$.note' AS note
  FROM (
    SELECT * EXCLUDE (users), unnest(users -> '$[*]') AS element,
           unnest(range(json_array_length(users)::BIGINT))::INT AS element_no
    FROM good_listings
  )
),
listed AS (
  SELECT *, nullif(regexp_extract(note, '/document/d/([a-zA-Z0-9_-]+)', 1), '') AS doc_id,
         next_listing_id IS NULL AS is_current
  FROM elements WHERE username IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, username ORDER BY element_no DESC) = 1
),
routed AS (
  SELECT * EXCLUDE (sent),
         sent ->> '$.secret' AS sent_secret,
         sent ->> '$.action' AS sent_action,
         CASE WHEN coalesce(body, '') = '' THEN 'no_body'
              WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
              WHEN sent_secret IS DISTINCT FROM 'fixture' THEN 'unauthorized'
              WHEN sent_action IN ('create', 'update', 'delete') THEN sent_action
              ELSE 'unknown_action' END AS route,
         route IN ('create', 'update', 'delete') AS accepted,
         coalesce(nullif(sent ->> '$.username', ''), 'user') AS name,
         nullif(sent ->> '$.doc_id', '') AS sent_doc_id,
         CASE WHEN route = 'create' THEN 'd' || md5(request_id) ELSE sent_doc_id END AS doc_id,
         coalesce(sent ->> '$.content', '') AS content
  FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS sent FROM raw_requests)
),
effective AS (
  SELECT r.* FROM routed r
  LEFT JOIN docs d USING (doc_id)
  LEFT JOIN routed c ON c.route = 'create' AND c.doc_id = r.doc_id
  WHERE r.accepted
    AND CASE WHEN r.route = 'create' THEN d.doc_id IS NULL
             ELSE d.doc_id IS NOT NULL OR c.seq < r.seq OR (c.seq = r.seq AND c.request_id < r.request_id) END
),
replayed AS (
  SELECT doc_id,
         coalesce(title, regexp_replace(regexp_replace(regexp_replace(name, '^[^_]*_', ''),
           '[\x{10000}-\x{10FFFF}]', '__', 'g'), '[^a-zA-Z0-9._-]', '_', 'g')) AS title,
         coalesce(written, content) AS content,
         CASE WHEN name IS NULL THEN sharing ELSE 'link_view' END AS sharing,
         coalesce(trashed OR deleted, false) AS trashed,
         coalesce(n_applied, 0) AS n_applied, last_seq
  FROM docs FULL JOIN (
    SELECT doc_id, count(*) AS n_applied, max(seq) AS last_seq, bool_or(route = 'delete') AS deleted,
           max(name) FILTER (route = 'create') AS name,
           last(content ORDER BY seq, request_id) FILTER (route <> 'delete') AS written
    FROM effective GROUP BY doc_id
  ) USING (doc_id)
),
log_events AS (
  SELECT origin, min(line_no) AS line_no,
         timezone('UTC', try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g')) AS logged_at,
         regexp_extract(line, '\[(INFO|ERROR)\]', 1) AS level,
         regexp_extract(line, '(?s)\] (.*?)(: |$)', 1) AS event,
         CASE WHEN contains(line, ': ') THEN line[instr(line, ': ') + 2:] END AS detail
  FROM log_lines
  WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} \[(INFO|ERROR)\] ')
    AND logged_at IS NOT NULL
  GROUP BY origin, line
),
periods AS (
  SELECT origin, coalesce(check_interval, 60) AS check_interval, lag(detail) OVER server AS n_users,
         (epoch_ms(logged_at) - epoch_ms(lag(logged_at) OVER server)) / 1000 AS period_s
  FROM log_events LEFT JOIN origins USING (origin)
  WHERE event IN ('service started', 'users listed')
  WINDOW server AS (PARTITION BY origin ORDER BY line_no)
  QUALIFY event = 'users listed' AND lag(event) OVER server = 'users listed'
)
