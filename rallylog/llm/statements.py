"""DuckDB SQL reference implementations of selected reports, run against a ``documents`` table."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
  FROM words WHERE len(w) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), pairs AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
  SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reach AS (
  SELECT doc_id, doc_id AS other FROM sizes
  UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines
), judged AS (
  SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
    AND doc_id < max(doc_id) OVER same AS dropped
  FROM keyed WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
    AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_RULES_SQL = r"""
WITH texts AS (
  SELECT doc_id, source, coalesce(text, '') AS body, string_split(body, chr(10)) AS parts,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w, count(*) OVER (PARTITION BY source) AS peers
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(w) - 3)) AS place, unnest(
    list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))) AS run
  FROM texts
), repeats AS (
  SELECT doc_id, count(DISTINCT word) AS words FROM (
    SELECT doc_id, unnest(range(place, place + 5)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
  GROUP BY doc_id
), lines AS (
  SELECT *, regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789',
    'abcdefghijklmnopqrstuvwxyz000000000'), '[^\x20\x09-\x0D]+') AS normal
  FROM (SELECT doc_id, source, peers, unnest(parts) AS line FROM texts)
), by_line AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
    count(*) FILTER (frequent) AS lost_lines,
    sum(len(normal)) FILTER (frequent) AS lost_words
  FROM (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal)
      > greatest(3, peers * 0.005) AS frequent
    FROM lines WHERE len(normal) > 0)
  GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  coalesce(repeated, 0) AS n_dup_lines, coalesce(words, 0) AS n_repeat_words,
  n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
  NOT base_failed AND n_words - coalesce(lost_words, 0) >= greatest(10, n_words * 0.3) AS kept,
  coalesce(lost_lines, 0) AS n_boilerplate_lines,
  coalesce(lost_words, 0)::BIGINT AS n_boilerplate_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""
