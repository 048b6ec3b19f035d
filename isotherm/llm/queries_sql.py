"""Reference DuckDB queries used to cross-check the corpus reports."""

_TEXTS = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

EXACT_DUPLICATE_GROUPS = rf"""
WITH {_TEXTS},
tidy AS (SELECT doc_id, regexp_replace(text, '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM texts)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM tidy WINDOW equal AS (PARTITION BY text)
"""

SHARED_LINE_REMOVAL = rf"""
WITH {_TEXTS},
split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM texts),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_SPAN_REMOVAL = rf"""
WITH {_TEXTS},
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, n, word, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY n ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
