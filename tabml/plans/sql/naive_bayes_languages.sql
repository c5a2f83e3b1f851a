-- Multinomial naive Bayes language prediction for documents with doc_id mod 4 = 0,
-- trained on the rest with TF-IDF weights fitted on the training documents.
WITH d AS (SELECT doc_id, lang, coalesce(text, '') AS text FROM documents WHERE lang IS NOT NULL),
tr AS (SELECT * FROM d WHERE doc_id % 4 <> 0),
te AS (SELECT * FROM d WHERE doc_id % 4 = 0),
trc AS (
  SELECT doc_id, term, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM tr)
  GROUP BY doc_id, term
),
idf AS (SELECT term, ln((1.0 + (SELECT count(*) FROM tr)) / (1.0 + count(*))) + 1 AS idf FROM trc GROUP BY term),
trw AS (
  SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS w
  FROM (SELECT doc_id, term, n * idf AS raw FROM trc JOIN idf USING (term))
),
ct AS (SELECT tr.lang AS c, term, sum(w) AS W FROM trw JOIN tr USING (doc_id) GROUP BY tr.lang, term),
tot AS (SELECT c, sum(W) AS T FROM ct GROUP BY c),
cls AS (SELECT lang AS c, count(*) AS nc FROM tr GROUP BY lang),
tec AS (
  SELECT doc_id, term, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM te)
  GROUP BY doc_id, term
),
tew AS (
  SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS w
  FROM (SELECT doc_id, term, n * idf AS raw FROM tec JOIN idf USING (term))
),
scores AS (
  SELECT te.doc_id, cls.c,
         ln(cls.nc / (SELECT count(*) FROM tr)) +
         coalesce(sum(tew.w * ln((coalesce(ct.W, 0) + 1) / ((SELECT T FROM tot WHERE tot.c = cls.c) + (SELECT count(*) FROM idf)))), 0) AS s
  FROM te CROSS JOIN cls
  LEFT JOIN tew ON tew.doc_id = te.doc_id
  LEFT JOIN ct ON ct.term = tew.term AND ct.c = cls.c
  GROUP BY te.doc_id, cls.c, cls.nc
),
best AS (SELECT doc_id, c AS predicted, row_number() OVER (PARTITION BY doc_id ORDER BY s DESC, c) AS rk FROM scores)
SELECT te.doc_id, te.lang, best.predicted FROM te JOIN best ON te.doc_id = best.doc_id AND best.rk = 1
