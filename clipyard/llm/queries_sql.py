"""DuckDB statements of what the corpus queries return, where SQL can say it. The tests compare the two."""

EXACT_COPIES = """
    WITH folded AS (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM folded
    WINDOW copies AS (PARTITION BY text)
"""

PASSAGE_REMOVALS = r"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
    ), windows AS (
        SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ), judged AS (
        SELECT doc_id, word, place, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM windows
    ), covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""
