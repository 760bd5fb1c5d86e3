"""Reference SQL queries (DuckDB dialect) for reports whose columns are all fully determined by their specification.

The queries read the ``documents``, ``pages`` and ``benchmark`` views. They use brute-force comparison and are meant
for validating the operators on small datasets.
"""

REPEATED_PASSAGE_REPORT = """
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
),
places AS (
  SELECT row_no, place, hex(bytes[place:place]) AS byte,
         CASE WHEN place + 399 <= octet_length(bytes) THEN md5_number(bytes[place:place + 399]) END AS passage
  FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
),
starts AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM places),
covered AS (
  SELECT *, bool_or(is_repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 399 PRECEDING) AS is_removed
  FROM starts
),
runs AS (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS follows_cut FROM covered)
SELECT doc_id, count(place) AS n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND NOT follows_cut) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN runs USING (row_no)
GROUP BY row_no, doc_id
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
sets AS MATERIALIZED (
  SELECT row_no, doc_id, len(shingles) AS n_shingles, shingles
  FROM (
    SELECT *, list_distinct([concat_ws(' ', run[1], run[2], run[3], run[4], run[5]) FOR run IN
      list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)]]) AS shingles
    FROM texts
  )
),
members AS (SELECT row_no, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
  SELECT a.row_no, b.row_no AS partner
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.row_no, b.row_no, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
  SELECT row_no, doc_id AS reached_id FROM sets
  UNION
  SELECT partner, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
  SELECT *, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
  FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1]
                        FOR place IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN original END AS refers_to,
       replace(replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'),
         ' ', '%20'), chr(9), '%09'), chr(10), '%0A'), chr(13), '%0D') AS url,
       true AS is_intact
FROM payloads
"""

IMPORTANCE_SAMPLE = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, is_target,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
),
features AS MATERIALIZED (
  SELECT row_no, is_target, unnest([run[1], run[1] || ' ' || run[2], run[1] || ' ' || run[2] || ' ' || run[3]]) AS gram
  FROM (SELECT row_no, is_target, unnest(list_zip(words, words[2:], words[3:])) AS run FROM texts)
),
-- CRC-32, bit by bit and each byte's lowest bit first. 3988292384 is its reflected polynomial.
buckets AS MATERIALIZED (
  SELECT gram, xor(4294967295, list_reduce(
           [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))],
           lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384), 4294967295)) % 10000 AS bucket
  FROM (SELECT DISTINCT gram, encode(gram)::BIT AS bits FROM features WHERE gram IS NOT NULL)
),
gains AS (
  SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
  FROM (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) FILTER (NOT is_target)::DOUBLE AS s
    FROM features JOIN buckets USING (gram) GROUP BY bucket
  )
),
scored AS (
  SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n, 0) AS n_features, coalesce(total, 0)::BIGINT AS weight,
         (('0x' || sha256(concat('42:', doc_id))[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
         weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
  FROM texts LEFT JOIN (
    SELECT row_no, count(*) AS n, sum(gain) AS total
    FROM features JOIN buckets USING (gram) JOIN gains USING (bucket) GROUP BY row_no
  ) USING (row_no)
  WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN row_number() OVER draw <= 5 * count(*) FILTER (is_eligible) OVER () // 100
            THEN row_number() OVER draw END AS rank
FROM scored
WINDOW draw AS (ORDER BY is_eligible DESC, score DESC, doc_id NULLS LAST, n_features)
"""
