"""DuckDB reference implementations, used in tests, of the corpus queries that can be fully expressed in SQL."""

from starloom.llm.documents import WORD_PATTERN


def _words(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}')"


QUALITY_VERDICTS = f"""
WITH docs AS (SELECT row_number() OVER () AS n, doc_id, source, text, {_words("text")} AS words FROM documents),
lines AS (
    SELECT *, len({_words("line")}) AS size,
        regexp_replace(lower(array_to_string({_words("line")}, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT n, source, md5(text) AS copy_of, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE size > 0
), limits AS (
    SELECT source, least(greatest(0.005 * count(DISTINCT [text]), 5), 1000) AS most FROM docs GROUP BY ALL
), by_line AS (
    SELECT n, count(*) - count(DISTINCT line) AS repeats,
        count(*) FILTER (texts > if(size >= 10, 5, most)) AS lost_lines,
        sum(size) FILTER (texts > if(size >= 10, 5, most)) AS lost_words
    FROM (SELECT *, count(DISTINCT copy_of) OVER (PARTITION BY source, normalised) AS texts FROM lines) AS counted
    JOIN limits ON limits.source IS NOT DISTINCT FROM counted.source GROUP BY n
), windows AS (
    SELECT n, place, word, lead(word) OVER in_text AS second, lead(word, 2) OVER in_text AS third
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW in_text AS (PARTITION BY n ORDER BY place)
), by_window AS (
    SELECT n, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, word, second, third) > 1),
        range(3) AS steps(step)
    GROUP BY n
), figures AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(lost_lines, 0) AS n_boilerplate_lines, (n_words - coalesce(lost_words, 0))::BIGINT AS words_left
    FROM docs LEFT JOIN by_line USING (n) LEFT JOIN by_window USING (n)
)
SELECT * EXCLUDE (n_boilerplate_lines, words_left),
    NOT base_failed AND words_left >= 20 AND 100 * words_left >= 30 * n_words AS kept, n_boilerplate_lines, words_left
FROM figures"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT row_number() OVER () AS n, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda start: concat_ws(' ', words[start + 1], words[start + 2], words[start + 3])
    )) AS shingles
    FROM (SELECT doc_id, {_words(_LOWERED)} AS words FROM documents)
), members AS (SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.n, other.n AS partner FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.n, other.n, one.size, other.size HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT n, doc_id AS reached_id FROM sets UNION SELECT partner, reached_id FROM reached JOIN links USING (n)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT n, min(reached_id) AS component_id FROM reached GROUP BY n) USING (n)"""
