-- Check-in numbers standardised by mean and population deviation (0 counts as 1).
WITH s AS (
  SELECT avg(x) mx, coalesce(nullif(stddev_pop(x), 0), 1) sx, avg(y) my, coalesce(nullif(stddev_pop(y), 0), 1) sy,
         avg(accuracy) ma, coalesce(nullif(stddev_pop(accuracy), 0), 1) sa,
         avg(time) mt, coalesce(nullif(stddev_pop(time), 0), 1) st
  FROM checkins)
SELECT row_id, (x - mx) / sx AS x, (y - my) / sy AS y, (accuracy - ma) / sa AS accuracy, (time - mt) / st AS time
FROM checkins, s
