WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) END >= 0.95
),
reached(vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.target FROM links JOIN reached ON links.partner = reached.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
