"""DuckDB queries for the corpus jobs that can be expressed in SQL. Assumes one text per id."""

import string

_WORDS = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LOWERED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _numbered_words_sql(words_expr: str) -> str:
    return f"""
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT DISTINCT doc_id, {words_expr} AS words FROM documents)"""


WORDS_AFTER_DEDUP = f"""
    WITH windows AS (
        SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
        FROM ({_numbered_words_sql(_WORDS)})
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), marked AS (
        SELECT *, size = 20 AND row_number() OVER earliest_first > 1 AS is_repeat
        FROM windows
        WINDOW earliest_first AS (PARTITION BY phrase ORDER BY doc_id, word_no)
    ), covered AS (
        SELECT *, bool_or(is_repeat) OVER behind AS removed
        FROM marked
        WINDOW behind AS (PARTITION BY doc_id ORDER BY word_no ROWS 19 PRECEDING)
    ), totals AS (
        SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
            string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed) AS kept
        FROM covered
        GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
        sha256(coalesce(kept, '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents WHERE doc_id IS NOT NULL)
    LEFT JOIN totals USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (
        SELECT item_id, words, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS word_no
        FROM (SELECT item_id, {_LOWERED_WORDS} AS words FROM benchmark)
        WHERE len(words) > 0
    ), windows AS (
        SELECT item_id::VARCHAR AS item, words[word_no : word_no + 9] AS phrase FROM items
    ), numbered AS (
        SELECT *, list(word) OVER ahead AS words
        FROM ({_numbered_words_sql(_LOWERED_WORDS)})
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    ), stretches AS (
        SELECT doc_id, word_no, words[1 : size] AS phrase
        FROM numbered JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(words)
    ), hits AS (
        SELECT doc_id, item, unnest(range(word_no, word_no + len(phrase))) AS hit
        FROM stretches JOIN windows USING (phrase)
    ), totals AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits
        GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        totals.n_hit IS NOT NULL AS contaminated
    FROM (SELECT doc_id FROM documents WHERE doc_id IS NOT NULL)
    LEFT JOIN (SELECT doc_id, count(*) AS n_words FROM numbered GROUP BY doc_id) USING (doc_id)
    LEFT JOIN totals USING (doc_id)"""
