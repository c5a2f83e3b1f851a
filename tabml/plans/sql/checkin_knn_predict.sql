-- Five-nearest-neighbour place vote for block check-ins with row_id mod 4 = 0, trained
-- on the others, features standardised by the training rows (brute force).
WITH b AS (SELECT * FROM checkins WHERE x > 1.0 AND x < 1.25 AND y > 2.5 AND y < 2.75),
busy AS (SELECT place_id FROM b GROUP BY place_id HAVING count(*) > 10),
m AS (
  SELECT row_id, x, y, CAST(accuracy AS DOUBLE) AS accuracy,
         CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS DOUBLE) AS day,
         CAST(floor(((time % 86400) + 86400) % 86400 / 3600) AS DOUBLE) AS hour,
         CAST(isodow(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) - 1 AS DOUBLE) AS weekday,
         place_id
  FROM b WHERE place_id IN (SELECT place_id FROM busy)
), s AS (
  SELECT avg(x) mx, coalesce(nullif(stddev_pop(x), 0), 1) sx, avg(y) my, coalesce(nullif(stddev_pop(y), 0), 1) sy,
         avg(accuracy) ma, coalesce(nullif(stddev_pop(accuracy), 0), 1) sa,
         avg(day) md, coalesce(nullif(stddev_pop(day), 0), 1) sd,
         avg(hour) mh, coalesce(nullif(stddev_pop(hour), 0), 1) sh,
         avg(weekday) mw, coalesce(nullif(stddev_pop(weekday), 0), 1) sw
  FROM m WHERE row_id % 4 <> 0
), z AS (
  SELECT row_id, place_id, row_id % 4 = 0 AS is_test,
         (x - mx) / sx AS a, (y - my) / sy AS b2, (accuracy - ma) / sa AS c, (day - md) / sd AS d,
         (hour - mh) / sh AS e, (weekday - mw) / sw AS f
  FROM m, s
), pairs AS (
  SELECT q.row_id, r.row_id AS rid, r.place_id,
         row_number() OVER (PARTITION BY q.row_id ORDER BY
           (q.a - r.a) ^ 2 + (q.b2 - r.b2) ^ 2 + (q.c - r.c) ^ 2 + (q.d - r.d) ^ 2 + (q.e - r.e) ^ 2 + (q.f - r.f) ^ 2,
           r.row_id) AS rk
  FROM z q, z r WHERE q.is_test AND NOT r.is_test
), votes AS (
  SELECT row_id, place_id, count(*) AS n FROM pairs WHERE rk <= 5 GROUP BY row_id, place_id
), best AS (
  SELECT row_id, place_id AS predicted,
         row_number() OVER (PARTITION BY row_id ORDER BY n DESC, place_id) AS o FROM votes
)
SELECT z.row_id, z.place_id, best.predicted
FROM z JOIN best ON z.row_id = best.row_id AND best.o = 1
WHERE z.is_test
