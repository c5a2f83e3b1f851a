-- Size and mean of the first six components of each labelled cluster, with radar angles.
WITH d AS (SELECT unnest(range(6)) AS d)
SELECT label AS cluster, CAST(d.d AS INTEGER) AS d, CAST(count(*) AS BIGINT) AS size,
       avg(CAST(embedding[d.d + 1] AS DOUBLE)) AS centre, 2 * pi() * d.d / 6.0 AS angle
FROM embeddings, d WHERE label IS NOT NULL
GROUP BY label, d.d
