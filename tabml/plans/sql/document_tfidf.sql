-- Smoothed TF-IDF weights, unit length per document.
WITH c AS (
  SELECT doc_id, term, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
  GROUP BY doc_id, term
), idf AS (
  SELECT term, ln((1.0 + (SELECT count(*) FROM documents)) / (1.0 + count(*))) + 1 AS idf FROM c GROUP BY term
), r AS (SELECT doc_id, term, n * idf AS raw FROM c JOIN idf USING (term))
SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM r
