"""DuckDB reference SQL that the tests compare the named queries against. It runs on views named after the tables."""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE sound AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM sound one JOIN sound other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.partner = reached.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
