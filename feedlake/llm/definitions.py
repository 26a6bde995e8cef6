"""Reference DuckDB queries over the corpus tables, for report logic expressible in plain SQL."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), words AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place,
           len(words) AS n_words
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), ngrams AS (
    SELECT id AS item_id, next_words AS ngram FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS hit
    FROM ahead, (SELECT DISTINCT len(ngram) AS size FROM ngrams), ngrams
    WHERE NOT is_item AND len(ngram) = size AND next_words[:size] = ngram
), found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
"""

COMMON_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_ASCII_LOWER}) AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
