"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY solid ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY solid) AS group_size,
       doc_id = keep_id AS kept,
       sha256(solid) AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS solid
    FROM documents
)
"""

WARC_RECORDS_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', latest, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS latest
    FROM pages
)
"""

TOP_K_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 5
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
