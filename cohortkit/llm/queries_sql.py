"""The exact corpus reports as DuckDB SQL, for the tests to compare with."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlaps_of AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT o.doc_id, other FROM overlaps_of o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles,
       (SELECT min(origin) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
                  AS passage
    FROM placed),
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
