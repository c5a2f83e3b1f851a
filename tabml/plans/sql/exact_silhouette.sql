-- Exact mean silhouette of the labelled vectors under Euclidean distance.
WITH p AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
), d AS (
  SELECT a.vec_id, a.label AS c, b.label AS rc, sum(list_distance(a.v, b.v)) AS dsum, count(*) AS n
  FROM p a, p b GROUP BY a.vec_id, a.label, b.label
), r AS (
  SELECT vec_id, sum(CASE WHEN rc = c THEN dsum END) / (sum(CASE WHEN rc = c THEN n END) - 1) AS a,
         sum(CASE WHEN rc = c THEN n END) AS an, min(CASE WHEN rc <> c THEN dsum / n END) AS b
  FROM d GROUP BY vec_id
)
SELECT CASE WHEN (SELECT count(DISTINCT label) FROM p) < 2 THEN NULL ELSE
       avg(CASE WHEN an <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END)
       END AS silhouette,
       CAST(count(*) AS BIGINT) AS rows
FROM r
