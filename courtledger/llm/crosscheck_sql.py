"""DuckDB reference queries for the job outputs that can be expressed in SQL.

``SUBSTRING_DEDUP_SQL`` reproduces a full result. The others cover only model-independent columns.
"""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_UPPERCASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place, true AS seen FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), judged AS (
    SELECT *, count(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS cut
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BASE_LICENSE_SCAN_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), {_ASCII_UPPERCASE}, lower({_ASCII_UPPERCASE})),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase
    FROM words
), found AS (
    SELECT doc_id, place, CASE
        WHEN phrase LIKE 'gnu general public license %' THEN 'gpl'
        WHEN phrase LIKE 'apache license %' THEN 'apache'
        WHEN phrase LIKE 'cc by %' THEN 'cc-by'
        WHEN phrase LIKE 'mit license %' THEN 'mit' END AS label
    FROM ahead
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label NOT NULL) AS first_word,
       max(place) FILTER (label NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id FROM documents) LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

SITE_RULES_SQL = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     {_ASCII_UPPERCASE}, lower({_ASCII_UPPERCASE})) AS host
    FROM pages
)
SELECT page_id, host, path, CASE
    WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
FROM parts
"""

FIXED_QUALITY_RULES_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
