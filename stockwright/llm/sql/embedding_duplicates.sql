-- The cosine of all pairs of usable vectors, and the closure of their links.
WITH ids AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM ids
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS other_no
    FROM usable AS one JOIN usable AS other ON one.row_no <> other.row_no
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) END >= 0.95
)
SELECT id AS vec_id, n_links, component_id, id IS NOT DISTINCT FROM component_id AS kept
FROM ids JOIN ($linked_groups) USING (row_no)
