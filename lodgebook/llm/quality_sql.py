"""DuckDB SQL reference implementation of the base metrics in ``queries.quality_verdicts``, used for testing."""

BASE_METRICS_SQL = r"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), single AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), phrases AS (
    SELECT serial, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM single WINDOW onward AS (PARTITION BY serial ORDER BY place)
), repeated AS (
    SELECT serial, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY serial, phrase) > 1
), covered AS (
    SELECT serial, count(DISTINCT inside) AS n_covered
    FROM (SELECT serial, unnest([place, place + 1, place + 2]) AS inside FROM repeated) GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (serial)
"""
