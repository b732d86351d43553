"""Equivalent DuckDB SQL for some of the reports in ``queries``, over the same tables."""

import string

_LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256({_LOWERCASE_TEXT_EXPR}) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_EXPR})
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), docs AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < latest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, latest, NULL) AS refers_to
FROM records
"""
