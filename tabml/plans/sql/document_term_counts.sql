-- Occurrences of each term in each document.
SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
GROUP BY doc_id, term
