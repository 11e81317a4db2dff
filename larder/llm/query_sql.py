"""DuckDB SQL reference implementations of selected corpus queries, over the same tables."""

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, list_transform(words, lambda word:
            translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS words
        FROM ({_WORDS_SQL})
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
            lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
        FROM texts WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY ALL
    ), links AS (
        SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
        WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id,
           (SELECT count(*) FROM links WHERE a = doc_id) AS n_links, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), firsts AS (
        SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
               payload_bytes >= 100 AND page_id > first_id AS is_revisit
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to
    FROM firsts
"""

DEDUPLICATED_PASSAGES_SQL = f"""
    WITH texts AS ({_WORDS_SQL}), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        )
    ), judged AS (
        SELECT *, n = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
        FROM windows
    ), marked AS (
        SELECT *, bool_or(is_repeat) OVER behind AS cut
        FROM judged WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), ''))
               AS kept_sha256
    FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
