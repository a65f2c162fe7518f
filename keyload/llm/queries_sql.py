"""Brute-force DuckDB reference queries for the jobs in :mod:`keyload.llm.queries` that can be expressed in SQL."""


def _extract_words_sql(text_expr: str, word_pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}')"


_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_WORDS_SQL = _extract_words_sql(
    _LOWERCASE_TEXT_SQL, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
)
_RAW_WORDS_SQL = _extract_words_sql("text", r"[^\x20\x09-\x0D]+")

CONTAMINATION_REPORT = f"""
    WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::varchar item_id, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    patterns AS (
        SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0
    ),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM docs, (SELECT DISTINCT size FROM patterns)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_places, list_sort(list_distinct(list(item_id))) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN patterns USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEAT_REMOVAL_REPORT = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_RAW_WORDS_SQL} AS words FROM documents)
    ),
    runs AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
        FROM words
    ),
    starts AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
