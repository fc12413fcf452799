"""Brute-force DuckDB reference SQL for the text queries with exact results. Compares words rather than hashes."""


def _words_expr(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_words_expr(_LOWERCASE_EXPR)} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) WHERE one <> other GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes AS a ON one = a.doc_id JOIN sizes AS b ON other = b.doc_id
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size"""

WORDS_LEFT_AFTER_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_words_expr("text")} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
starts AS (SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER behind AS removed FROM starts
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
