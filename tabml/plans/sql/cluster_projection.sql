-- Components 1 and 20 (zero-based) of every vector with its cluster.
SELECT vec_id, CAST(embedding[2] AS DOUBLE) AS comp_a, CAST(embedding[21] AS DOUBLE) AS comp_b,
       label AS cluster
FROM embeddings
