"""DuckDB reference SQL for the exact parts of the corpus queries, used by the tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STRIPPED_LINE_SQL = r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"
_LINES_SQL = """
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents
), runs AS (
    SELECT doc_id, place, total, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS total
          FROM words)
), sets AS (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(total - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN sets USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM sets a JOIN sets b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT *, {_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS key
    FROM ({_LINES_SQL})
), keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN keepers USING (key) GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS total
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM words QUALIFY place + 7 <= total
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) t(step)
    GROUP BY doc_id
), sizes AS (
    SELECT doc_id, count(*) AS n, sum(length(word))::BIGINT AS chars FROM words GROUP BY doc_id
), doubles AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled FROM ({_LINES_SQL})
    WHERE regexp_matches(line, '[^ \x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_words, coalesce(chars, 0) AS word_chars,
    length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(doubled, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN doubles USING (doc_id)
LEFT JOIN repeats USING (doc_id)
"""
