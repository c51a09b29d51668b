WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id AS origin, other.vec_id AS target
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) END >= 0.95
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reachable JOIN links ON origin = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE origin = vec_id) AS n_links, min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
