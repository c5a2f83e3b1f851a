-- The labelled corpus read back from one folder per language and one file per document.
SELECT doc_id, coalesce(text, '') AS text,
       CAST(dense_rank() OVER (ORDER BY lang) - 1 AS INTEGER) AS label, lang AS label_name
FROM documents WHERE lang IS NOT NULL
