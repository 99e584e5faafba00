"""DuckDB reference SQL for the corpus queries it can express, written for clarity, not scale."""

DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""

BEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

DUPLICATE_TEXTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, count, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS count, unnest(words) AS word,
            generate_subscripts(words, 1) AS place FROM worded)
    ) WHERE place <= greatest(count - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT own, other FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = own JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.own = r.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

INFILLED_TEXTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || sha256('7:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS opening,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') AS closing,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
             WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(opening) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || opening || '<S>' || closing || '<M>' || middle
        WHEN 'spm' THEN '<S>' || closing || '<P>' || opening || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
