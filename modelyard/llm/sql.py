"""Brute-force DuckDB SQL reference queries that define the expected output of the exact corpus jobs."""

DOCUMENT_COMPONENTS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place < greatest(total - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 90 * (a.size + b.size - shared.size)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
),
degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links GROUP BY one)
SELECT doc_id, size AS n_shingles, min(target) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

PRODUCT_CODES = """
WITH RECURSIVE
kept AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector, len(embedding) // 4 AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
pieces AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, vector[place + 1] AS value
    FROM (SELECT *, unnest(range(len(vector))) AS place FROM kept)
),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 256),
books AS (
    SELECT 0 AS rounds, part, entry, place, value FROM seeds JOIN pieces USING (vec_id)
    UNION ALL
    SELECT rounds + 1, part, entry, place, coalesce(mean, value)
    FROM books LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM pieces JOIN (
            SELECT vec_id, part, entry FROM pieces p JOIN books b USING (part, place) GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, part ORDER BY sum((p.value - b.value) * (p.value - b.value)), entry
            ) = 1
        ) USING (vec_id, part)
        GROUP BY ALL
    ) USING (part, entry, place)
    WHERE rounds < 4
),
final AS MATERIALIZED (FROM books WHERE rounds = 4),
nearest AS (
    SELECT vec_id, part, entry, sum((p.value - b.value) * (p.value - b.value)) AS distance
    FROM pieces p JOIN final b USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value::VARCHAR, ',' ORDER BY part, entry, place)) FROM final) AS codebooks_sha256
FROM nearest JOIN kept USING (vec_id) GROUP BY vec_id, label
"""

JUMP_SHARDS = """
WITH RECURSIVE
jumps AS (
    SELECT doc_id, doc_id::HUGEINT & 18446744073709551615 AS state, 0::BIGINT AS shard FROM documents
    UNION ALL
    SELECT
        doc_id,
        (state * 2862933555777941757 + 1) & 18446744073709551615 AS drawn,
        floor((shard + 1) * (2147483648::DOUBLE / ((drawn >> 33) + 1)::DOUBLE))::BIGINT
    FROM jumps WHERE shard < 17
),
dealt AS (
    SELECT doc_id, max(shard) FILTER (shard < 16) AS shard, max(shard) FILTER (shard < 17) AS grown_shard,
           min(shard) FILTER (shard >= 16) AS next_shard
    FROM jumps GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(strlen(text), 0) + 1 AS size,
    'key' AS law,
    shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY next_shard DESC, doc_id) - 1 AS slot,
    grown_shard::INTEGER AS grown_shard
FROM documents JOIN dealt USING (doc_id)
"""
