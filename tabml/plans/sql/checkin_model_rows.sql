-- Block check-ins of places seen more than ten times in the block, with calendar features.
WITH b AS (SELECT * FROM checkins WHERE x > 1.0 AND x < 1.25 AND y > 2.5 AND y < 2.75),
busy AS (SELECT place_id FROM b GROUP BY place_id HAVING count(*) > 10)
SELECT row_id, x, y, accuracy,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS INTEGER) AS day,
       CAST(floor(((time % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       CAST(isodow(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) - 1 AS INTEGER) AS weekday,
       place_id
FROM b WHERE place_id IN (SELECT place_id FROM busy)
