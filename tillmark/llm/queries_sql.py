"""DuckDB reference queries for the text counts and the benchmark contamination report."""

import string

TEXT_COUNTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY doc ORDER BY place)),
repeated AS (
    FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
covered AS (
    SELECT doc, count(DISTINCT place + step) AS n_covered
    FROM (SELECT doc, place, unnest(range(3)) AS step FROM repeated) GROUP BY doc)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""

_NORMALISED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark),
known AS (
    SELECT DISTINCT item, width, words[place : place + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
placed AS (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT doc, place, list(word) OVER own AS ahead
    FROM placed
    WINDOW own AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
hits AS (
    SELECT doc, item, unnest(range(place, place + width)) AS hit
    FROM windows JOIN known ON ahead[1] = phrase[1] AND ahead[1 : width] = phrase),
found AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""
