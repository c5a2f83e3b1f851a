-- Corpus vocabulary in code-point order with document frequency and total occurrences.
WITH c AS (
  SELECT doc_id, term, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
  GROUP BY doc_id, term
), v AS (SELECT term, count(*) AS doc_freq, sum(n) AS total FROM c GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_id,
       CAST(doc_freq AS BIGINT) AS doc_freq, CAST(total AS BIGINT) AS total
FROM v
