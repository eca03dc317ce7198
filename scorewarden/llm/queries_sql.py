"""Brute-force DuckDB SQL implementation of the exact search, used as a reference in tests."""

QUANTIZED_TOP_TEN = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.components, other.components)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0)
QUALIFY rank <= 10"""
