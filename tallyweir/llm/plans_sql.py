"""DuckDB reference queries that tests use to verify the output of some predefined corpus pipelines."""

REPEATED_PASSAGE_REMOVALS = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut FROM judged),
totals AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (cut) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT cut) AS kept
    FROM covered GROUP BY doc_id
)
SELECT documents.doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN totals ON documents.doc_id IS NOT DISTINCT FROM totals.doc_id"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
queries AS (SELECT vec_id AS query_id, min(vector) AS query FROM vectors WHERE vec_id % 100 = 0 GROUP BY vec_id),
scores AS (
    SELECT query_id, vec_id, coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query, vector)]), 0) AS score
    FROM queries JOIN vectors ON query_id <> vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10"""
