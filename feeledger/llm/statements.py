"""DuckDB reference SQL that defines the expected results of two corpus queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
words AS (
    SELECT line, is_item, id, len(words) AS n_words,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
),
windows AS (
    SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
),
hits AS (
    SELECT line, item_id, unnest(range(place, place + size)) AS place
    FROM runs
    JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(runs.run)
    JOIN windows ON windows.run = runs.run[:size]
    WHERE NOT is_item
),
found AS (
    SELECT line, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON texts.line = found.line
WHERE NOT is_item
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS line, vec_id,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.line, query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY line ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""
