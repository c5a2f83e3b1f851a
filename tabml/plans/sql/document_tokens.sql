-- Lower-case word tokens of each document in text order.
SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS tokens FROM documents
