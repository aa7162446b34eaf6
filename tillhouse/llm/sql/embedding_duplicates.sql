-- Groups of vectors with a cosine of 0.9 or more, from the cosine of every pair.
WITH RECURSIVE
usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN embedding])
        AND list_bool_or([number != 0 FOR number IN embedding])
    GROUP BY vec_id
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
),
components AS (
    SELECT vec_id, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links
    FROM reach GROUP BY vec_id
)
SELECT vec_id, n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM embeddings LEFT JOIN components USING (vec_id)
