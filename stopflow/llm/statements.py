"""Independent DuckDB reference implementations of corpus queries, used to validate results on small tables."""

NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS component
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, CAST(sum(asked.component * found.component) AS BIGINT) AS score
    FROM components AS asked JOIN components AS found USING (dimension)
    WHERE asked.vec_id % 100 = 0 AND found.vec_id <> asked.vec_id
    GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
